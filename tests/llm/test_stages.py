from pathlib import Path

import pytest

from tests.llm.made_up import create_dataframe
from ticketlake.llm.stages import publish_stages, run_stages
from ticketlake.sources.scratch import materialize, temporary_scratch

ROWS = [(number, "text", "a") for number in range(1, 13)]


def make_drop_multiples_stages(divisors, on_start):
    def make_stage(divisor):
        def drop_multiples(spark, docs, data_dir):
            on_start(divisor)
            return materialize(docs).filter(f"doc_id % {divisor} != 0")

        return f"without_{divisor}", drop_multiples

    return [make_stage(divisor) for divisor in divisors]


def ids(docs):
    return sorted(row.doc_id for row in docs.collect())


def test_scratch_dir_retains_only_current_stage_input(spark):
    with temporary_scratch(spark) as scratch_dir:
        table_counts = []

        def record_table_count(_):
            table_counts.append(
                len(list(Path(scratch_dir.removeprefix("file:")).rglob("_SUCCESS")))
            )

        result = run_stages(
            create_dataframe(spark, ROWS),
            make_drop_multiples_stages([2, 3, 5, 7], record_table_count),
            "",
        )
        record_table_count(None)
        assert ids(result) == [1, 11] and table_counts == [0, 1, 1, 1, 1]


def test_publish_resumes_from_stage_whose_write_failed(spark, tmp_path):
    docs = create_dataframe(spark, ROWS)
    started_stages = []
    stages = make_drop_multiples_stages([2, 3, 5], started_stages.append)
    failing_stage = (
        "without_3",
        lambda spark, docs, data_dir: docs.filter(
            "assert_true(doc_id < 11, 'stopped') IS NULL"
        ),
    )
    with pytest.raises(Exception, match="stopped"):
        publish_stages(docs, [stages[0], failing_stage, stages[2]], "", str(tmp_path))

    for _ in range(2):
        tables = publish_stages(docs, stages, "", str(tmp_path))
        assert list(map(ids, tables.values())) == [
            [1, 3, 5, 7, 9, 11],
            [1, 5, 7, 11],
            [1, 7, 11],
        ]
        assert started_stages == [2, 3, 5]
