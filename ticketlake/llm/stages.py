"""Run a corpus through named pipeline stages, each reading the Parquet output of the previous stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources.scratch import releases_steps, temporary_scratch
from ticketlake.sources.tables import Table

# A (name, transform) pair. The transform takes the session, the current documents and the directory of other inputs.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@releases_steps
def run_stages(docs: DataFrame, stages: Sequence[Stage], data_dir: str) -> DataFrame:
    """Run the stages in order and return the final result, materialized in the shared scratch directory.

    Each stage's output is deleted once the next is written, so at most two copies of the corpus are stored at a time.
    """
    *upstream, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        run_stages(docs, upstream, data_dir) if upstream else docs,
        data_dir,
    )


def publish_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Publish each stage's result as the table `<output_dir>/<name>`, and return the existing tables by name.

    The run resumes after the last published stage, so an interruption loses at most the stage in progress, and
    earlier tables may have expired. The input is not checked against that of the interrupted run: use a new
    `output_dir` if the documents or settings change.
    """
    spark = docs.sparkSession
    tables = {name: Table(spark, f"{output_dir}/{name}") for name, _ in stages}
    num_completed = 0
    for stage_number, table in enumerate(tables.values(), 1):
        if table.exists():
            num_completed, docs = stage_number, table.read()
    for name, stage in stages[num_completed:]:
        with temporary_scratch(spark):
            docs = tables[name].replace(stage(spark, docs, data_dir))
    return {name: table.read() for name, table in tables.items() if table.exists()}
