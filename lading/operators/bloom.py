"""Blocked Bloom filters of seen keys, stored as tables and built by Spark jobs.

A filter is a DataFrame ``(name, num_blocks, num_hashes, block, bits)``: one
row per stored block, ``bits`` a Spark bitmap of 32,768 bits (bit ``p`` is
bit ``p % 8`` of byte ``p div 8``). A block that is not stored is all zeros.

A key's hex digest ``h = md5(decimal text of the key)`` gives three unsigned
32-bit numbers ``a, b, c`` (hex digits 1-8, 9-16 and 17-24). The key lives in
block ``a % num_blocks`` and sets bits ``(b + i * (c | 1)) % 32768`` for
``i < num_hashes`` (double hashing inside one block, so a test touches one
block only).

Every operation is a DataFrame job. Building and adding aggregate bitmaps per
block, which Spark combines map-side, so a map task ships at most one
4 KiB bitmap per block whatever its key count. Tests join keys to blocks;
the filter side is broadcast only when ``num_blocks * 4 KiB`` is below a
size bound, else both sides are shuffled on the block number. Parameters
(two integers per filter) are the only values read back to the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lading.session import list_dirs, path_exists, stored

BLOCK_BITS = 32768
BLOCK_BYTES = BLOCK_BITS // 8

# Capacity and false-positive rate a filter is sized for by default.
DEFAULT_CAPACITY = 1_000_000
DEFAULT_ERROR_RATE = 0.01

# Largest filter (in bytes of bits) joined by broadcast instead of a shuffle.
BROADCAST_LIMIT_BYTES = 64 << 20

FILTER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("num_blocks", T.IntegerType()),
    T.StructField("num_hashes", T.IntegerType()),
    T.StructField("block", T.LongType()),
    T.StructField("bits", T.BinaryType()),
])
FILTER_COLUMNS = [f.name for f in FILTER_SCHEMA.fields]


class ParameterMismatch(ValueError):
    """Two filters with different ``num_blocks`` or ``num_hashes`` were combined."""


def size_for(capacity: int = DEFAULT_CAPACITY, error_rate: float = DEFAULT_ERROR_RATE) -> tuple[int, int]:
    """``(num_blocks, num_hashes)`` for ``capacity`` keys at ``error_rate``.

    ``m = ceil(-n ln p / (ln 2)^2)`` bits, ``k = ceil(m / n * ln 2)`` hashes and
    ``ceil(m / 32768)`` blocks; 1,000,000 keys at 1% give 293 blocks, k = 7.
    """
    m = math.ceil(-capacity * math.log(error_rate) / (math.log(2) ** 2))
    k = math.ceil(m / capacity * math.log(2))
    return math.ceil(m / BLOCK_BITS), k


def _hex_word(h: Column, start: int) -> Column:
    return F.conv(F.substr(h, F.lit(start), F.lit(8)), 16, 10).cast("bigint")


def key_text(key: Column) -> Column:
    """The text that is hashed: the decimal text of an integer key."""
    return key.cast("string")


def key_block(key: Column, num_blocks: int) -> Column:
    """The block number of ``key``."""
    return F.pmod(_hex_word(F.md5(key_text(key)), 1), F.lit(num_blocks).cast("bigint"))


def key_positions(key: Column, num_hashes: int) -> Column:
    """The ``num_hashes`` bit positions of ``key`` inside its block, as an array."""
    h = F.md5(key_text(key))
    return _positions(_hex_word(h, 9), _hex_word(h, 17).bitwiseOR(F.lit(1)), num_hashes)


def _positions(b: Column, step: Column, num_hashes: int) -> Column:
    return F.array(*[F.pmod(b + F.lit(i) * step, F.lit(BLOCK_BITS)) for i in range(num_hashes)])


def bit_is_set(bits: Column, pos: Column) -> Column:
    """Whether bit ``pos`` of the bitmap ``bits`` is 1 (false for a null bitmap)."""
    byte = F.conv(F.hex(F.substr(bits, F.floor(pos / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (pos % 8).cast("int")) == 1, F.lit(False))


def _zero_bits() -> Column:
    return F.unhex(F.lit("00" * BLOCK_BYTES))


def _shape(blocks: DataFrame, name: str, num_blocks: int, num_hashes: int) -> DataFrame:
    return blocks.select(F.lit(name).alias("name"), F.lit(num_blocks).cast("int").alias("num_blocks"),
                         F.lit(num_hashes).cast("int").alias("num_hashes"),
                         F.col("block").cast("bigint").alias("block"), "bits")


def _with_empty_block(spark: SparkSession, blocks: DataFrame, witness: DataFrame | None = None) -> DataFrame:
    """``blocks``, or a single all-zero block 0 when ``blocks`` has no row.

    The zero row is kept by an anti-join against at most one row of
    ``witness`` (default ``blocks``), so no count is taken on the driver.
    ``witness`` is any DataFrame that has a row exactly when ``blocks`` has
    one, such as the non-null keys a filter is built from: its first row is
    found without running the aggregation a second time.
    """
    zero = spark.range(1).select(F.lit(1).alias("_k"), F.lit(0).cast("bigint").alias("block"),
                                 _zero_bits().alias("bits"))
    any_block = (blocks if witness is None else witness).limit(1).select(F.lit(1).alias("_k"))
    return blocks.unionByName(zero.join(any_block, "_k", "left_anti").drop("_k"))


def touched_bits(keys: DataFrame, key: str, num_blocks: int, num_hashes: int) -> DataFrame:
    """``keys`` with ``block`` and one row per bit position ``pos`` the key sets."""
    # The digest words are computed in a projection first: a generator's
    # argument gets no common-subexpression elimination, so hashing inside
    # the explode would run MD5 once per position.
    h = F.md5(key_text(F.col(key)))
    hashed = keys.select("*", F.pmod(_hex_word(h, 1), F.lit(num_blocks).cast("bigint")).alias("block"),
                         _hex_word(h, 9).alias("_b"), _hex_word(h, 17).bitwiseOR(F.lit(1)).alias("_step"))
    return hashed.select(*keys.columns, "block",
                         F.explode(_positions(F.col("_b"), F.col("_step"), num_hashes)).alias("pos"))


def _blocks_from_bits(bits: DataFrame) -> DataFrame:
    return bits.groupBy("block").agg(F.bitmap_construct_agg("pos").alias("bits"))


def build(keys: DataFrame, key: str, name: str, num_blocks: int, num_hashes: int) -> DataFrame:
    """The filter of every key in column ``key`` of ``keys``.

    One row per block with a set bit; with no keys, one all-zero block 0 so
    the parameters are still stored. Null keys are skipped. Repeated keys set
    the same bits, so no distinct is needed before the aggregation.
    """
    present = keys.select(key).where(F.col(key).isNotNull())
    bits = touched_bits(present, key, num_blocks, num_hashes)
    blocks = _with_empty_block(keys.sparkSession, _blocks_from_bits(bits), present)
    return _shape(blocks, name, num_blocks, num_hashes)


def named(filters: DataFrame, name: str) -> DataFrame:
    """The rows of filter ``name``, copies of a block folded into one row."""
    rows = filters.where(F.col("name") == F.lit(name))
    return (rows.groupBy("name", "num_blocks", "num_hashes", "block")
            .agg(F.bitmap_or_agg("bits").alias("bits"))
            .select(*FILTER_COLUMNS))


def parameters(filt: DataFrame) -> tuple[int, int] | None:
    """``(num_blocks, num_hashes)`` of a filter, or None when it has no row.

    Raises ``ParameterMismatch`` when its rows disagree.
    """
    found = filt.select("num_blocks", "num_hashes").distinct().limit(2).collect()
    if not found:
        return None
    if len(found) > 1:
        raise ParameterMismatch(f"rows of one filter carry different parameters: {found}")
    return int(found[0][0]), int(found[0][1])


def _blocks_side(filt: DataFrame, num_blocks: int) -> DataFrame:
    side = filt.select("block", "bits")
    if num_blocks * BLOCK_BYTES <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(side)
    return side


def contains(probes: DataFrame, key: str, filt: DataFrame, params: tuple[int, int] | None = None) -> DataFrame:
    """``probes`` with ``maybe_seen``: true when all of the key's bits are set.

    No false negatives. An empty or absent filter answers false for every
    key; so does a key whose block is not stored. The filter's parameters are
    read from its rows unless given as ``params``.
    """
    params = params or parameters(filt)
    if params is None:
        return probes.withColumn("maybe_seen", F.lit(False))
    num_blocks, num_hashes = params
    h = F.md5(key_text(F.col(key)))
    keyed = probes.select("*", F.pmod(_hex_word(h, 1), F.lit(num_blocks).cast("bigint")).alias("_block"),
                          _hex_word(h, 9).alias("_b"), _hex_word(h, 17).bitwiseOR(F.lit(1)).alias("_step"))
    side = _blocks_side(filt, num_blocks).withColumnRenamed("block", "_block").withColumnRenamed("bits", "_bits")
    joined = keyed.join(side, "_block", "left")
    # The k bit tests are spelled out as one conjunction (k is known here),
    # which stays in generated code; a higher-order function over the
    # position array would be interpreted row by row.
    bits = F.col("_bits")
    seen = bits.isNotNull()
    for i in range(num_hashes):
        seen = seen & bit_is_set(bits, F.pmod(F.col("_b") + F.lit(i) * F.col("_step"), F.lit(BLOCK_BITS)))
    return joined.select(*probes.columns, F.coalesce(seen, F.lit(False)).alias("maybe_seen"))


def drop_reported(rows: DataFrame, key: str, filt: DataFrame, params: tuple[int, int] | None = None) -> DataFrame:
    """Rows of ``rows`` whose key the filter does not report; a null key is never reported."""
    return contains(rows, key, filt, params).where(~F.col("maybe_seen")).drop("maybe_seen")


def merge(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
    """The union of two filters with equal parameters, named ``name``.

    Raises ``ParameterMismatch`` before any row is produced when the
    parameters differ. The block-wise OR is commutative, associative and
    idempotent, so replicas merge in any order and grouping.
    """
    pa, pb = parameters(a), parameters(b)
    if pa is not None and pb is not None and pa != pb:
        raise ParameterMismatch(f"cannot merge filters with parameters {pa} and {pb}")
    params = pa or pb
    if params is None:
        raise ValueError("both filters are empty and carry no parameters")
    return _or_blocks(a, b, name, params)


def _or_blocks(a: DataFrame, b: DataFrame, name: str, params: tuple[int, int]) -> DataFrame:
    """Block-wise OR of two filters already known to have ``params``."""
    blocks = (a.select("block", "bits").unionByName(b.select("block", "bits"))
              .groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits")))
    return _shape(blocks, name, *params)


def add(filt: DataFrame | None, keys: DataFrame, key: str, name: str,
        default: tuple[int, int] | None = None) -> DataFrame:
    """The filter ``filt`` with the keys of ``keys`` added.

    An absent or empty ``filt`` starts empty with ``default`` parameters
    (sized for one million keys at 1% when not given). Equal to merging the
    old filter with one built from the new keys alone.
    """
    params = parameters(filt) if filt is not None else None
    if params is None:
        return build(keys, key, name, *(default or size_for()))
    # The new keys' filter has ``params`` by construction, so it is merged
    # without reading its parameters back (which would run the build twice).
    merged = _or_blocks(filt, build(keys, key, name, *params), name, params)
    set_blocks = merged.where(F.bitmap_count("bits") > 0).select("block", "bits")
    witness = (filt.where(F.bitmap_count("bits") > 0).select(F.lit(1).alias("_w"))
               .unionByName(keys.where(F.col(key).isNotNull()).select(F.lit(1).alias("_w"))))
    return _shape(_with_empty_block(keys.sparkSession, set_blocks, witness), name, *params)


def stats(filters: DataFrame) -> DataFrame:
    """Per filter name: parameters, stored blocks, set bits and derived figures.

    ``fill`` is the share of set bits; ``expected_fp`` the mean over all
    ``num_blocks`` blocks of ``(set / 32768) ^ num_hashes`` (the chance that a
    new key hits only set bits); ``estimated_keys`` the sum over blocks of
    ``-(32768 / k) ln(1 - set / 32768)``, null once any block is full.
    """
    x = F.bitmap_count("bits").cast("double")
    k = F.col("num_hashes").cast("double")
    per_block = (filters.groupBy("name", "num_blocks", "num_hashes", "block")
                 .agg(F.bitmap_or_agg("bits").alias("bits"))
                 .select("name", "num_blocks", "num_hashes", x.alias("x"),
                         F.pow(x / BLOCK_BITS, k).alias("p_hit"),
                         (-(F.lit(float(BLOCK_BITS)) / k) * F.log1p(-x / BLOCK_BITS)).alias("keys")))
    agg = per_block.groupBy("name").agg(
        F.min("num_blocks").alias("num_blocks"), F.min("num_hashes").alias("num_hashes"),
        F.count(F.lit(1)).alias("stored_blocks"), F.sum("x").cast("bigint").alias("bits_set"),
        F.sum("p_hit").alias("p_hit"), F.max("x").alias("max_x"), F.sum("keys").alias("keys"))
    total = F.col("num_blocks").cast("double") * BLOCK_BITS
    return agg.select(
        "name", F.col("num_blocks").cast("int").alias("num_blocks"),
        F.col("num_hashes").cast("int").alias("num_hashes"), "stored_blocks", "bits_set",
        (F.col("bits_set") / total).alias("fill"),
        (F.col("p_hit") / F.col("num_blocks")).alias("expected_fp"),
        F.when(F.col("max_x") < BLOCK_BITS, F.col("keys")).alias("estimated_keys"))


def equal_pairs(filters: DataFrame) -> DataFrame:
    """``(name_a, name_b, equal)`` for every pair of filter names, ``name_a < name_b``.

    Equal means the same parameters and the same bits in every block, an
    unstored block counting as all zeros (so all-zero blocks are dropped
    before comparing). Bits are compared block by block with a full outer
    join keyed on (pair, block); no filter is gathered into one row.
    """
    params = filters.select("name", "num_blocks", "num_hashes").distinct()
    a = params.select(F.col("name").alias("name_a"), F.col("num_blocks").alias("nb_a"),
                      F.col("num_hashes").alias("k_a"))
    b = params.select(F.col("name").alias("name_b"), F.col("num_blocks").alias("nb_b"),
                      F.col("num_hashes").alias("k_b"))
    pairs = a.join(b, F.col("name_a") < F.col("name_b"))
    same_params = pairs.where((F.col("nb_a") == F.col("nb_b")) & (F.col("k_a") == F.col("k_b")))
    set_blocks = (filters.groupBy("name", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
                  .where(F.bitmap_count("bits") > 0))
    side_a = same_params.select("name_a", "name_b").join(
        set_blocks.select(F.col("name").alias("name_a"), "block", F.col("bits").alias("bits_a")), "name_a")
    side_b = same_params.select("name_a", "name_b").join(
        set_blocks.select(F.col("name").alias("name_b"), "block", F.col("bits").alias("bits_b")), "name_b")
    differing = (side_a.join(side_b, ["name_a", "name_b", "block"], "full_outer")
                 .where(~F.col("bits_a").eqNullSafe(F.col("bits_b")))
                 .select("name_a", "name_b").distinct().withColumn("differs", F.lit(True)))
    out = pairs.join(differing, ["name_a", "name_b"], "left")
    equal = ((F.col("nb_a") == F.col("nb_b")) & (F.col("k_a") == F.col("k_b"))
             & F.col("differs").isNull())
    return out.select("name_a", "name_b", equal.alias("equal"))


def first_to_set(rows: DataFrame, key: str, order: Sequence[str], filt: DataFrame | None,
                 default: tuple[int, int] | None = None,
                 params: tuple[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Lossy first-wins dedup through a filter, as a one-row-at-a-time loop would do it.

    Taken in ``order`` (which must be unique per row), a row is kept when
    the filter does not report its key, and its key is then added. A
    dropped row sets no new bit, so the filter before a row is the start
    filter plus the bits of every earlier row; a row is therefore kept
    exactly when it is the earliest row touching some bit the start filter
    lacks. That is a ``min`` per (block, bit), combined map-side, and a
    semi-join back: no loop and no ordered pass. The rows are sorted and numbered
    first, so the ``min`` is one of numbers, which needs no sort: a task holds
    one number per bit of the filter at most, however many rows it reads. The
    filter's parameters are read from its rows unless given as ``params``.

    Returns ``(kept rows, updated filter)``.
    """
    if params is None and filt is not None:
        params = parameters(filt)
    if params is None:
        params = default or size_for()
        filt = None
    num_blocks, num_hashes = params
    # Stored, the rows keep their numbers whenever they are read.
    keyed = stored(rows.where(F.col(key).isNotNull()).orderBy(*order).withColumn("_n", F.monotonically_increasing_id()),
                   "numbered-rows")
    bits = touched_bits(keyed.select("_n", key), key, num_blocks, num_hashes)
    first = bits.groupBy("block", "pos").agg(F.min("_n").alias("_n"))
    if filt is not None:
        side = _blocks_side(filt, num_blocks)
        first = (first.join(side, "block", "left")
                 .where(~bit_is_set(F.col("bits"), F.col("pos"))).drop("bits"))
    kept = keyed.join(first.select("_n").distinct(), "_n", "left_semi").select(*rows.columns)
    new_blocks = _shape(_blocks_from_bits(bits), "_new", num_blocks, num_hashes)
    name = "id"
    if filt is not None:
        name = filt.select("name").first()[0]
        updated = _or_blocks(filt, new_blocks, name, params)
    else:
        updated = _shape(_with_empty_block(rows.sparkSession, new_blocks.select("block", "bits"), keyed),
                         name, num_blocks, num_hashes)
    return kept, updated


class FilterStore:
    """Versions of filters kept under a folder, one sub-folder per version.

    ``root/NAME/version=N`` holds version ``N`` of filter ``NAME``. A version
    is written once (never overwritten) and counts once Spark's commit has
    written its ``_SUCCESS`` marker, so a save cut short by a failure is
    skipped on load and the previous version stays the latest.
    """

    _VERSION = re.compile(r"^version=(\d+)$")

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, spark: SparkSession, name: str) -> list[int]:
        """Complete versions of ``name``, oldest first."""
        found = []
        for d in list_dirs(spark, self._dir(name)):
            m = self._VERSION.match(d)
            if m and path_exists(spark, f"{self._dir(name)}/{d}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def _all_versions(self, spark: SparkSession, name: str) -> list[int]:
        return sorted(int(m.group(1)) for d in list_dirs(spark, self._dir(name))
                      if (m := self._VERSION.match(d)))

    def save(self, spark: SparkSession, filt: DataFrame, name: str | None = None) -> int:
        """Write ``filt`` as the next version of its filter; returns the version."""
        if name is None:
            name = filt.select("name").first()[0]
        existing = self._all_versions(spark, name)
        version = (existing[-1] + 1) if existing else 1
        (filt.select(*FILTER_COLUMNS).write.mode("errorifexists")
         .parquet(f"{self._dir(name)}/version={version:06d}"))
        return version

    def save_version(self, spark: SparkSession, filt: DataFrame, name: str, version: int) -> None:
        """Write ``filt`` as version ``version`` of ``name``, as a replay-safe step.

        A stream saves the state after micro-batch ``N`` as version ``N + 1``.
        When that version is already complete (the batch ran before and its
        progress was not recorded), the same deterministic filter is not
        written again; an attempt cut short is replaced.
        """
        folder = f"{self._dir(name)}/version={version:06d}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return
        filt.select(*FILTER_COLUMNS).write.mode("overwrite").parquet(folder)

    def load(self, spark: SparkSession, name: str, version: int | None = None) -> DataFrame | None:
        """The latest complete version of ``name`` (or ``version``), None if there is none."""
        if version is None:
            done = self.versions(spark, name)
            if not done:
                return None
            version = done[-1]
        return spark.read.schema(FILTER_SCHEMA).parquet(f"{self._dir(name)}/version={version:06d}")
