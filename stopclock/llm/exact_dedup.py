"""Exact deduplication against a persistent digest index, using only Spark SQL.

The index is a Parquet table, bucketed and sorted by digest. Each batch is aggregated to one row per distinct text and
sort-merge joined with the index, so neither the document text nor the index is shuffled, regardless of index size.
"""

import hashlib
import math
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm.texts import sanitize_text
from stopclock.operators.skew import skew_join
from stopclock.sources.storage import Location, Scratch

# Each entry takes 40 bytes, so a full bucket is about 160 MB.
_DIGESTS_PER_BUCKET = 4_000_000
_MIN_BUCKETS = 16
# Matches any whitespace run except a single space, which is the common case and needs no replacement.
_WHITESPACE_TO_NORMALIZE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` after collapsing each whitespace run to one space."""
    return F.unhex(F.sha2(F.regexp_replace(text, _WHITESPACE_TO_NORMALIZE, " "), 256))


class DigestIndex:
    """A persistent index that maps the digest of each distinct text to the id of its canonical document.

    The index is stored in ``folder`` and can be reopened by later sessions. Concurrent writers are not supported.
    ``expected_texts`` determines the bucket count of a new index; an existing index keeps its original count.
    """

    def __init__(self, spark: SparkSession, folder: str, expected_texts: int = 0):
        self._spark = spark
        root = Location(spark, folder)
        bucket_count_file = root / "_BUCKETS"
        if not bucket_count_file.exists():
            bucket_count_file.write_text(
                str(max(_MIN_BUCKETS, math.ceil(expected_texts / _DIGESTS_PER_BUCKET)))
            )
        self.buckets = int(bucket_count_file.read_text())
        # Spark only recognizes bucketing for tables registered in the catalog.
        self._table = f"digest_index_{self.buckets}_{hashlib.sha256(root.uri.encode()).hexdigest()[:16]}"
        location = root.qualified.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        """Drop the index table from the catalog without deleting its data files."""
        self._spark.sql(f"DROP TABLE {self._table}")

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return df.join(self.entries().hint("merge"), "digest", "anti")

    def _append_unseen(self, df: DataFrame) -> None:
        # Write each bucket from a single task so that a batch adds one sorted file per bucket.
        bucket_id = F.pmod(F.hash("digest"), F.lit(self.buckets))
        self.unseen(df).select("digest", "keep_id").repartition(
            self.buckets, bucket_id
        ).write.insertInto(self._table)

    def compact_into(self, folder: str, expected_texts: int = 0) -> None:
        """Compact the index into a new one with a single file per bucket, leaving the source unchanged.

        Every batch adds files and grows the buckets. The new index is sized for ``expected_texts`` or the current
        entry count, whichever is larger. Retrying after a failure appends only the missing entries.
        """
        entries = self.entries()
        with DigestIndex(
            self._spark, folder, max(expected_texts, entries.count())
        ) as target_index:
            target_index._append_unseen(entries)

    def add(self, documents: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication result for each input row.

        The columns are ``doc_id``; ``keep_id``, the smallest id with that text in the first batch that contained it;
        ``group_size``, the number of rows in this batch with that text; ``kept``; and ``text_sha256`` in hex.

        Null text is treated as empty. Duplicate rows each count toward ``group_size`` and get the same result. A row
        with a null id is kept only if no row with an id has the same text. Other columns are ignored.
        This is idempotent: re-adding a batch, even after a partial failure, gives the same index and results.
        """
        scratch = Scratch(self._spark)
        digests = scratch.keep(
            documents.select(
                F.col("doc_id").cast("bigint"),
                text_digest(sanitize_text()).alias("digest"),
            )
        )
        batch_groups = scratch.keep(
            digests.groupBy("digest").agg(
                F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
        )
        self._append_unseen(batch_groups)

        resolved_groups = scratch.keep(
            batch_groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        )
        scratch.release(batch_groups)
        return skew_join(digests, resolved_groups, ["digest"], "group_size").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def exact_duplicates(
    documents: DataFrame, index_folder: str | None = None
) -> DataFrame:
    """Run ``DigestIndex.add`` on the index in ``index_folder``, or on a temporary, application-scoped index."""
    spark = documents.sparkSession
    with DigestIndex(
        spark, index_folder or Scratch(spark).path, documents.count()
    ) as index:
        return index.add(documents)
