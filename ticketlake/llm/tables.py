"""Read corpus tables from a data directory, where each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the following tables, including any extra columns.

    documents    doc_id, text, lang, source, n_chars
    labels       doc_id, quality (0 or 1), for a subset of the documents
    pages        page_id, url, html
    embeddings   vec_id, embedding, label
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
