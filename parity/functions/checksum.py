"""Order-free column checksums without a Python UDF.

h(v) is the MD5 digest of the UTF-8 text of v read as a 128-bit unsigned
integer, modulo M = 2^31 - 1.  The 32 hex digits are read as three chunks:
a (2 digits, 8 bits), b and c (15 digits, 60 bits each), so the number is
a*2^120 + b*2^60 + c.  Since 2^31 = 1 (mod M), 2^120 = 2^27 and 2^60 = 2^29
(mod M), hence h = (a*2^27 + (b mod M)*2^29 + c mod M) mod M, which stays
in 64-bit integer arithmetic and whole-stage codegen.

The column checksum is the lower-case hex MD5 of the decimal text of the sum
of h over all non-null values: equal multisets give equal checksums, and the
sum is a plain aggregate, so it is computed partially on every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = 2147483647  # 2^31 - 1


def _chunk(hexdigest: Column, start: int, length: int) -> Column:
    return F.conv(F.substring(hexdigest, start, length), 16, 10).cast("bigint")


def digest(text: Column) -> Column:
    """Hex MD5 of the UTF-8 text (null for null)."""
    return F.md5(text.cast("binary"))


def h31_of_digest(d: Column) -> Column:
    """h(v) from the hex MD5 of v."""
    m = F.lit(MODULUS)
    a, b, c = _chunk(d, 1, 2), _chunk(d, 3, 15), _chunk(d, 18, 15)
    return (a * F.lit(1 << 27) + (b % m) * F.lit(1 << 29) + (c % m)) % m


def h31(text: Column) -> Column:
    """MD5 of the text as a 128-bit integer, modulo 2^31 - 1 (null for null)."""
    return h31_of_digest(digest(text))


def hash_sum(text: Column) -> Column:
    """Aggregate: sum of h over non-null values, as an exact decimal (no
    overflow however many rows)."""
    return F.sum(h31(text).cast("decimal(20,0)"))


def checksum_of_sum(total: Column) -> Column:
    """Hex MD5 of the decimal text of a hash sum; the MD5 of '0' when empty."""
    return F.md5(F.coalesce(total.cast("decimal(38,0)").cast("string"), F.lit("0")))


def column_checksum(text: Column) -> Column:
    """Aggregate checksum of a text column (see module doc)."""
    return checksum_of_sum(hash_sum(text))


def checksums_long(df: DataFrame, texts: list[tuple[str, Column]]) -> DataFrame:
    """Checksums of many text expressions of one table in one scan, in long
    form (key, checksum, hashed_values, n_rows).

    Rows are unpivoted to (key, text) so the hash expression appears once in
    the generated code (a wide projection of dozens of MD5s makes methods too
    large for the JIT), then grouped by key with map-side partial sums.  Every
    key gets a row, also on an empty table (the MD5 of '0', zero counts)."""
    spark = df.sparkSession
    keys = spark.createDataFrame([(k,) for k, _ in texts], "key string")
    if not texts:
        return keys.select("key", F.lit(None).cast("string").alias("checksum"),
                           F.lit(0).cast("bigint").alias("hashed_values"),
                           F.lit(0).cast("bigint").alias("n_rows"))
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), t.cast("string").alias("v")) for k, t in texts])
    hashed = df.select(F.inline(pairs)).select("key", h31(F.col("v")).alias("h"))
    sums = (hashed.groupBy(F.col("key").alias("_k"))
            .agg(F.sum(F.col("h").cast("decimal(20,0)")).alias("_sum"),
                 F.count("h").alias("_hv"), F.count(F.lit(1)).alias("_n")))
    return (F.broadcast(keys).join(sums, F.col("key") == F.col("_k"), "left")
            .select("key", checksum_of_sum(F.col("_sum")).alias("checksum"),
                    F.coalesce("_hv", F.lit(0)).alias("hashed_values"),
                    F.coalesce("_n", F.lit(0)).alias("n_rows")))
