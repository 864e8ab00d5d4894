"""Read corpus tables and filter documents by an operator's keep/drop decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.operators.skew import broadcast_if_small
from stopclock.sources.storage import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table for CPU-heavy work such as tokenization, repartitioning it if parallelism is too low.

    Each Parquet row group is read by a single task, so a table with few row groups would leave most cores idle. Only
    those tables are repartitioned. The check does not read any columns.
    """
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(parallelism) if 0 < 2 * nonempty_partitions < parallelism else df
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the ``documents`` that ``decisions`` (``doc_id``, ``kept``) marks as kept, with columns unchanged.

    ``doc_id`` identifies a document. Rows that share an id, including null, are kept as a group if any of them is
    kept, and are then deduplicated by text. Only rejected or duplicate ids are joined, so the corpus is not shuffled
    as long as they are few enough to broadcast.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids = broadcast_if_small(
        materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows"))
    )
    join_condition = documents["doc_id"].eqNullSafe(flagged_ids["doc_id"])
    unique_docs = documents.join(flagged_ids, join_condition, "anti")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        documents.join(duplicate_ids, join_condition, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
