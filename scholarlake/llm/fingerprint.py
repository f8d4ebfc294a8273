"""Document fingerprints by a homomorphic multiset hash.

A text is the multiset of its paragraphs (lines). Each paragraph is hashed to a wide
vector, and a text's fingerprint is the sum of these vectors, every lane modulo 2^32.
So the order of paragraphs does not matter, and adding or removing a paragraph adds
or subtracts its vector without reading the rest of the text.

A paragraph's vector has two parts:

* eight lanes hashed from the whole paragraph, which decide equality;
* a sketch: one lane counting the paragraph's phrases and 128 lanes that each count the phrases with one hash bit set. As these
  counts behave like random projections, the angle between two sketches tells which
  share of their phrases two texts have in common. A phrase goes on to a word that ends in
  an e or in anything but a letter from a to z, so a word put in changes one phrase only.

Everything is column arithmetic within a row, without UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarlake.llm.text import read_documents, whole_text

PHRASES = r"(?:[^ \n]++(?<=[A-Za-df-z]) (?=[^ \n]))*+[^ \n]+"
LANE = (1 << 32) - 1
BIT_OF_EACH_LANE = (1 << 32) + 1  # two lanes to a long
EQUALITY_SEEDS = range(4)
SKETCH_SEEDS = range(4, 6)
WIDTH = 2 * len(EQUALITY_SEEDS) + 1 + 32 * len(SKETCH_SEEDS)

ROWS_PER_BLOCK = 1024
MOST_BLOCKS = 4095


def _lane_sums(parts: Column, seed: int, shifts: range, mask: int) -> Column:
    """Sum over `parts` of their hash, shifted by each of `shifts` and masked."""
    hashes = F.transform(parts, lambda p: F.xxhash64(p, F.lit(seed)))
    return F.aggregate(
        hashes,
        F.array_repeat(F.lit(0).cast("long"), len(shifts)),
        lambda sums, h: F.zip_with(
            sums,
            F.lit(list(shifts)),
            lambda total, s: total + F.call_function("shiftrightunsigned", h, s).bitwiseAND(F.lit(mask)),
        ),
    )


def multiset_hash(text: Column) -> Column:
    """The fingerprint of a text as an array of `WIDTH` longs; null counts as empty."""
    text = whole_text(text)
    phrases = F.regexp_extract_all(text, F.lit(PHRASES), F.lit(0))
    equality = [
        _lane_sums(F.split(text, "\n", -1), seed, range(0, 64, 32), LANE) for seed in EQUALITY_SEEDS
    ]
    sketch = [_lane_sums(phrases, seed, range(32), BIT_OF_EACH_LANE) for seed in SKETCH_SEEDS]
    whole = F.transform(F.flatten(F.array(*equality)), lambda v: v.bitwiseAND(F.lit(LANE)))
    return F.concat(whole, F.array(F.size(phrases).cast("long")), *sketch)


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint of two texts' paragraphs together, or, with sign -1, of those of
    `left` without those of `right`."""

    def lane(a: Column, b: Column, shift: int) -> Column:
        a, b = (F.shiftrightunsigned(v, shift).bitwiseAND(F.lit(LANE)) for v in (a, b))
        return F.shiftleft((a + sign * b).bitwiseAND(F.lit(LANE)), shift)

    return F.zip_with(left, right, lambda a, b: lane(a, b, 32).bitwiseOR(lane(a, b, 0)))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def _projections(fingerprint: Column) -> Column:
    """The sketch's counts, each as the excess of phrases with the bit over those without."""
    start = 2 * len(EQUALITY_SEEDS) + 1
    phrases = F.element_at(fingerprint, start)
    packed = F.slice(fingerprint, start + 1, WIDTH - start)
    low = F.transform(packed, lambda v: (2 * v.bitwiseAND(F.lit(LANE)) - phrases).cast("double"))
    high = F.transform(packed, lambda v: (2 * F.shiftrightunsigned(v, 32) - phrases).cast("double"))
    return F.concat(low, high)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 (nothing in common) to 1 (equal)."""
    a, b = _projections(left), _projections(right)
    norm = F.sqrt(_dot(a, a) * _dot(b, b))
    cosine = F.when(norm > 0, _dot(a, b) / norm).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def _block_starts(docs: DataFrame) -> list[int]:
    """Ids that cut the id order into blocks of about equal size; the first is the least.

    Their number is bounded: beyond `ROWS_PER_BLOCK` x `MOST_BLOCKS` rows blocks grow.
    """
    ids = docs.where("doc_id is not null")
    blocks = min(MOST_BLOCKS, ids.count() // ROWS_PER_BLOCK + 1)
    cuts = F.percentile_approx("doc_id", [i / blocks for i in range(blocks)], 100 * blocks)
    least, found = ids.agg(F.min("doc_id"), cuts).first()
    return sorted({least, *found}) if found else []


def _blocks(doc_id: Column, starts: list[int]) -> Column:
    """The block of an id, and for a block's first id also the block before it, marked."""
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    padded = F.lit(starts + [2**63 - 1] * (2 * steps[0] - 1 - len(starts)))
    count = F.aggregate(  # binary search for the number of starts up to the id
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(padded, at + step - 1) <= doc_id, at + step).otherwise(at),
    )
    own = F.struct(count.alias("block"), F.lit(False).alias("marker"))
    before = F.when(count > 1, count - 1).otherwise(len(starts))
    return F.when(
        F.get(padded, count - 1) == doc_id,
        F.array(own, F.struct(before.alias("block"), F.lit(True).alias("marker"))),
    ).otherwise(F.array(own))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text, hash) with the text and hash of the next
    higher doc_id; after the last comes the first.

    Ids are cut into blocks, and the first row of each block is also sent, as a marker,
    to the end of the block before it, so one shuffle brings all neighbours together.
    A repeated id is ordered by text. A row without an id has no next document: it
    gets an empty text.
    """
    numbered = docs.where("doc_id is not null")
    unnumbered = docs.where("doc_id is null").select(
        "doc_id", "text", "hash", F.lit("").alias("next_text"),
        multiset_hash(F.lit("")).alias("next_hash"),
    )
    starts = _block_starts(docs.select("doc_id"))
    if not starts:
        return unnumbered
    order = Window.partitionBy("at.block").orderBy("at.marker", "doc_id", "text")
    placed = numbered.select("*", F.explode(_blocks(F.col("doc_id"), starts)).alias("at"))
    led = placed.select(
        "at", "doc_id", "text", "hash",
        F.lead("text").over(order).alias("next_text"),
        F.lead("hash").over(order).alias("next_hash"),
    )
    return led.where("not at.marker").drop("at").union(unnumbered)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of `docs`, its edited text, and compare them.

    The edited text replaces the last half of a text by the start of the next document.
    Returns one row per row of `docs`: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text counts as empty; an empty
    table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    rows = with_next(texts.withColumn("hash", multiset_hash(F.col("text"))))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    rows = rows.select("*", edited.alias("edited")).select(
        "*", multiset_hash(F.col("edited")).alias("edited_hash")
    )
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(F.col("hash")).alias("fingerprint"),
        as_hex(F.col("edited_hash")).alias("edited_fingerprint"),
        likeness(F.col("hash"), F.col("edited_hash")).alias("near_edited"),
        likeness(F.col("hash"), F.col("next_hash")).alias("near_next"),
    )


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return document_fingerprints(read_documents(spark, data_dir))
