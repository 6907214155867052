"""Deduplicate redelivered messages: records with the same key and the same value bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, pmod, sha2, unhex

_DEDUP_BUCKETS = 1024


def message_digest() -> Column:
    """Return a 32-byte digest of key and value. Keyless records use partition and offset, so each is unique."""
    key_and_value = concat(
        concat(F.hex("msg_key"), lit(":")).cast("binary"), "msg_value"
    )
    partition_offset = concat_ws("@", "partition_id", "msg_offset").cast("binary")
    return unhex(sha2(coalesce(key_and_value, partition_offset), 256))


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Keep one record per message in a stream, however far apart its duplicates arrive.

    Streaming deduplication has no map-side combine, so a heavily redelivered message would overload one task. To
    limit skew, records are first salted into buckets and deduplicated per bucket. State holds digests, not payloads.
    """
    salt = pmod(F.hash("partition_id", "msg_offset"), lit(_DEDUP_BUCKETS))
    salted_df = records.withColumns({"identity": message_digest(), "lane": salt})
    return (
        salted_df.dropDuplicates(["identity", "lane"])
        .dropDuplicates(["identity"])
        .select(*records.columns)
    )
