"""Evaluate models on holdout tickets against simple baselines computed in this module."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, substring_index, when

from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import landed
from ticketlake.models import queries
from ticketlake.models.forecast import forecast_volume
from ticketlake.models.outcomes import MissedDueDate, ResolutionTime
from ticketlake.models.segments import segment_postal_codes
from ticketlake.sources.inputs import Inputs
from ticketlake.sources.tables import Table


def get_holdout_labels_and_baselines(
    data_dir: str, label_sql: str, filter_sql: str, agg_func: str
) -> dict[str, tuple[float, float]]:
    """Return each holdout ticket's label and baseline: the aggregated training label for its agency and problem."""
    rows = connect_duckdb(data_dir).sql(
        f"""WITH examples AS (
                SELECT *, {label_sql} AS outcome, year(created_date) < 2025 AS past FROM landed_requests
                QUALIFY count(unique_key) OVER (PARTITION BY unique_key) = 1 AND {filter_sql}),
            kinds AS (
                SELECT [agency, complaint_type] AS kind, {agg_func}(outcome) AS usual
                FROM examples WHERE past GROUP BY 1)
            SELECT unique_key, outcome, coalesce(usual, (SELECT {agg_func}(outcome) FROM examples WHERE past))
            FROM examples LEFT JOIN kinds ON kind IS NOT DISTINCT FROM [agency, complaint_type] WHERE NOT past"""
    )
    return {
        ticket_id: (label, baseline) for ticket_id, label, baseline in rows.fetchall()
    }


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_resolution_time_error_is_within_tolerance_of_group_median_baseline(
    spark, data_dir, tmp_path
):
    label_sql = "date_sub('hour', created_date, closed_date)"
    holdout = get_holdout_labels_and_baselines(
        data_dir, label_sql, "closed_date >= created_date", "median"
    )
    scored = queries.predict_resolution_hours(
        spark, data_dir, model_dir=str(tmp_path)
    ).collect()
    assert_same_rows(
        (row[:2] for row in scored),
        ((ticket_id, hours) for ticket_id, (hours, _) in holdout.items()),
    )
    assert all(0 <= row.predicted_hours < float("inf") for row in scored)

    error = np.mean(
        [
            abs(np.log1p(row.predicted_hours) - np.log1p(row.actual_hours))
            for row in scored
        ]
    )
    baseline_error = np.mean(
        [
            abs(np.log1p(baseline) - np.log1p(hours))
            for hours, baseline in holdout.values()
        ]
    )
    assert error <= 1.02 * baseline_error
    assert Table(spark, f"{tmp_path}/errors").read().first() == pytest.approx(
        (len(scored), error, baseline_error)
    )


def test_risk_brier_score_is_within_tolerance_of_group_mean_baseline(
    spark, data_dir, tmp_path
):
    label_sql = "((closed_date <= due_date) IS NOT TRUE)::INT"
    holdout = get_holdout_labels_and_baselines(
        data_dir, label_sql, "due_date < DATE '2026-03-15'", "avg"
    )
    scored = queries.predict_missed_due_date(
        spark, data_dir, model_dir=str(tmp_path)
    ).collect()
    assert_same_rows(
        (row[:2] for row in scored),
        ((ticket_id, bool(missed)) for ticket_id, (missed, _) in holdout.items()),
    )
    assert all(0 <= row.risk <= 1 for row in scored)

    error = np.mean([(row.risk - row.missed) ** 2 for row in scored])
    baseline_error = np.mean(
        [(baseline - missed) ** 2 for missed, baseline in holdout.values()]
    )
    assert error <= 1.02 * baseline_error
    assert Table(spark, f"{tmp_path}/errors").read().first() == pytest.approx(
        (len(scored), error, baseline_error)
    )


def test_saved_model_scores_open_tickets_and_unseen_categories(
    spark, inputs, tiny_dir, tmp_path
):
    scored = queries.predict_missed_due_date(spark, tiny_dir, model_dir=str(tmp_path))
    risks = {row.ticket_id: row.risk for row in scored.collect()}
    model = MissedDueDate.load(spark, f"{tmp_path}/model")

    open_tickets = (
        Inputs(spark, tiny_dir)
        .tickets()
        .drop("status", "closed_date", "resolution_description")
    )
    rescored = dict(model.score(open_tickets).select("ticket_id", "estimate").collect())
    assert {ticket_id: rescored[ticket_id] for ticket_id in risks} == pytest.approx(
        risks
    )

    unseen_df = inputs(
        landed_requests=[
            landed("1"),
            landed("2", None, agency=None, complaint_type=None),
        ]
    ).tickets()
    assert all(0 < row.estimate < 1 for row in model.score(unseen_df).collect())


def test_holdout_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    examples = ResolutionTime.examples(Inputs(spark, tiny_dir).tickets())
    altered = examples.withColumn(
        "label", when(F.year("created_date") < 2025, col("label")).otherwise(9.0)
    )
    runs = [
        ResolutionTime.backtest(df, queries.TRAINING_CUTOFF, str(tmp_path / name))
        for name, df in (("true", examples), ("altered", altered))
    ]
    assert_same_rows(
        *(scored.select("ticket_id", "estimate").collect() for scored in runs)
    )


def test_risk_is_zero_when_training_data_has_no_missed_due_dates(spark, inputs):
    days = ("2024-01-01", "2024-01-02", "2025-01-01")
    folder = inputs(
        landed_requests=[
            landed(day, day, day, due_date=pd.Timestamp("2026-01-01")) for day in days
        ]
    ).folder
    assert queries.predict_missed_due_date(spark, folder).collect() == [
        ("2025-01-01", False, 0.0)
    ]


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "tiny_dir", "small_dir", "medium_dir"]
)
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = "SELECT agency, year(created_date), month(created_date) FROM landed_requests WHERE agency IS NOT NULL"
    counts = Counter(connect_duckdb(data_dir).sql(sql).fetchall())
    history = [key for key in counts if key[1] in range(2020, 2025)]
    latest_year = {
        month: year for _, year, month in sorted(history, key=lambda key: key[1])
    }
    agency_months = [
        (agency, month)
        for agency in {key[0] for key in history}
        for month in range(1, 13)
    ]

    forecasts = queries.forecast_monthly_volume(
        spark, data_dir, model_dir=str(tmp_path)
    ).collect()
    assert_same_rows(
        (row[:3] for row in forecasts),
        ((a, date(2025, m, 1), counts[a, 2025, m]) for a, m in agency_months),
    )
    assert all(0 <= row.forecast_requests < float("inf") for row in forecasts)
    baseline_error = sum(
        abs(counts[a, latest_year.get(m), m] - counts[a, 2025, m])
        for a, m in agency_months
    )
    error = sum(abs(row.forecast_requests - row.actual_requests) for row in forecasts)
    assert error <= 1.1 * baseline_error
    assert Table(spark, f"{tmp_path}/errors").read().first() == pytest.approx(
        (error, baseline_error)
    )


def test_shorter_history_shrinks_forecast_toward_baseline(spark, small_dir):
    tickets = Inputs(spark, small_dir).tickets()
    deviations = []
    for start in ("2024-01-01", "2023-02-01", "2022-01-01"):
        forecasts = forecast_volume(
            tickets.where(f"created_date >= '{start}'"), 2020, 2025
        ).collect()
        deviations.append(
            sum(abs(row.forecast_requests - row.baseline_requests) for row in forecasts)
        )
    assert deviations[0] < 1 < deviations[1] < deviations[2]


def test_forecasts_ignore_future_data_and_are_robust_to_volume_spikes(spark, small_dir):
    tickets = Inputs(spark, small_dir).tickets().select("agency", "created_date")

    def compute_forecasts(df) -> np.ndarray:
        sorted_df = forecast_volume(df, 2020, 2025).orderBy("agency", "forecast_month")
        return np.array([row.forecast_requests for row in sorted_df.collect()])

    reference = compute_forecasts(tickets)
    assert np.allclose(
        compute_forecasts(tickets.where("year(created_date) < 2025")), reference
    )
    spike_df = tickets.where("agency = 'MPAT'").withColumn(
        "created_date", lit("2024-06-01").cast("timestamp_ntz")
    )
    assert (
        np.abs(compute_forecasts(tickets.union(spike_df)) - reference).sum()
        < 0.1 * reference.sum()
    )


def compute_clustering_cost(profiles: pd.DataFrame, segments: pd.Series) -> float:
    return (
        ((profiles - profiles.groupby(segments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_segments_converge_and_cost_no_more_than_top_agency_quartiles(spark, data_dir):
    pdf = pd.read_parquet(
        f"{data_dir}/landed_requests.parquet", columns=["incident_zip", "agency"]
    ).dropna()
    pdf = pdf[pdf.incident_zip.str.fullmatch("[0-9]{5}")]
    counts = pd.crosstab(pdf.incident_zip, pdf.agency)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    actual = queries.zip_profile_segments(spark, data_dir).collect()
    assert_same_rows((row[:2] for row in actual), counts.sum(axis=1).items())
    segments = pd.Series({row.incident_zip: row.segment for row in actual}).sort_index()
    assert set(segments) == {0, 1, 2, 3}

    sorted_zips = profiles.sort_values(counts.sum().idxmax(), kind="stable").index
    quartiles = pd.Series(
        4 * np.arange(len(sorted_zips)) // len(sorted_zips), sorted_zips
    )
    assert compute_clustering_cost(profiles, segments) <= compute_clustering_cost(
        profiles, quartiles
    )
    centroids = profiles.groupby(segments).mean().to_numpy()
    assert (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == segments
    ).all()


@pytest.mark.parametrize(
    ("agencies", "segments"),
    [("A", 1), ("AB", 2), ("AAAAAAAB", 2), ("AAAAAAAAAAAABCD", 4)],
)
def test_segment_count_matches_distinct_profile_count(
    spark, inputs, agencies, segments
):
    rows = [
        landed("1", agency=agency, incident_zip=f"{code:05d}")
        for code, agency in enumerate(agencies)
    ]
    actual = queries.zip_profile_segments(
        spark, inputs(landed_requests=rows).folder
    ).collect()
    assert (
        len(actual) == len(agencies)
        and len({row.segment for row in actual}) == segments
    )


def test_topics_reflect_outcome_and_ignore_agency_names_and_boilerplate(spark, inputs):
    # The resolution descriptions are synthetic.
    outcomes = [
        "repaired the damage",
        "found no such condition",
        "passed the case to another desk",
    ]
    suffixes = [
        "",
        " Thank you for caring about your neighbourhood.",
        " Notes: " + "gate ladder cellar roof " * 500,
    ]
    rows = [
        landed(
            f"{index} {agency_name} {len(suffix)}",
            status="Closed",
            agency_name=agency_name,
            resolution_description=f"The {agency_name} {outcome}.{suffix}",
        )
        for index, outcome in enumerate(outcomes)
        for agency_name in ("Road Office", "Bureau of Parks, Ponds and Public Gardens")
        for suffix in suffixes
    ]
    rows += [
        landed("silent", status="Closed"),
        landed("digits", status="Closed", resolution_description="42"),
    ]
    rows.append(landed("open"))
    actual = queries.resolution_text_topics(
        spark, inputs(landed_requests=rows + rows[:2]).folder, themes=3
    ).collect()

    terms = defaultdict(set)
    for row in actual:
        terms[row.ticket_id.split()[0]].add(row.topic_terms)
    assert len(actual) == len(rows) - 1
    assert terms["silent"] == terms["digits"] == {None}
    for index, word in enumerate(["repaired", "found", "passed"]):
        (label,) = terms[str(index)]
        assert word in label


def test_city_dataset_topics_match_first_sentences(spark, small_dir):
    first_sentence = replace(
        substring_index("resolution_description", ".", 1), "agency_name"
    ).alias("opening")
    resolutions = (
        Inputs(spark, small_dir)
        .tickets()
        .where("status = 'Closed'")
        .select("ticket_id", first_sentence)
        .dropna()
    )
    topics_pdf = (
        queries.resolution_text_topics(spark, small_dir)
        .join(resolutions, "ticket_id")
        .toPandas()
    )
    contingency_table = pd.crosstab(topics_pdf.opening, topics_pdf.topic_no)
    assert contingency_table.max(axis=0).sum() >= 0.9 * len(topics_pdf)
    assert contingency_table.max(axis=1).sum() >= 0.9 * len(topics_pdf)


def test_rare_agencies_distinguish_postal_codes_at_high_cardinality(spark):
    common_df = spark.range(2400).selectExpr(
        "'00000' AS incident_zip", "CONCAT('common', id % 1200) AS agency"
    )
    rare_df = spark.range(1, 6).selectExpr("CONCAT('0000', id)", "CONCAT('rare', id)")
    assert {
        row.segment for row in segment_postal_codes(common_df.union(rare_df)).collect()
    } == {0, 1, 2, 3}


def test_rare_terms_form_topic_in_large_vocabulary(spark, inputs):
    # The resolution descriptions are synthetic.
    long_text = "Crew repaired damage. " + " ".join(
        map("".join, product(ascii_lowercase[:17], repeat=3))
    )
    resolutions = [long_text, long_text, "Referred elsewhere."]
    rows = [
        landed(str(index), status="Closed", resolution_description=text)
        for index, text in enumerate(resolutions)
    ]
    topics_df = queries.resolution_text_topics(
        spark, inputs(landed_requests=rows).folder, themes=2
    )
    assert (
        topics_df.where("ticket_id = '2'").first().topic_terms == "elsewhere, referred"
    )


def test_model_learns_rare_categories_at_high_cardinality(spark):
    def make_tickets(count: int, detail_sql: str, label_sql: str):
        features = (
            "'ROAD' AS agency",
            "'Pothole' AS problem",
            "'NORTH' AS borough",
            f"{detail_sql} AS problem_detail",
        )
        created_date_sql = "TIMESTAMP_NTZ '2024-01-01' AS created_date"
        return spark.range(count).selectExpr(
            *features, created_date_sql, f"DOUBLE({label_sql}) AS label"
        )

    rare_df = make_tickets(2, "CONCAT('rare', id)", "id")
    model = MissedDueDate.fit(
        make_tickets(36_000, "STRING(id DIV 2)", "id % 2").union(rare_df)
    )
    risks = dict(model.score(rare_df).select("label", "estimate").collect())
    assert risks[0] + 0.05 < risks[1]
