"""Secrets in text: known forms, and strings that pass for random.

Assignments, access keys and long hexadecimal numbers are found by pattern.
Other long tokens with letters are tested for randomness in the
alphabet they seem to be written in: are its characters equally frequent, do
values change sides of the middle as often as they should, and do neighbours
correlate?  The tokens that clearly fail are ordinary ones.  How clearly is
decided among tokens of similar length, so that a fixed share of the rejected
ones, at most, is truly random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_documents, small_side, whole_text
from ratewise.session import checkpointed

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_CHARS = 12
# Runs are matched whole, so a least length in the pattern finds the same ones.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
RANDOM = KINDS.index("random")

BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
ALPHABETS = [(r"^[0-9a-f]+$", "0123456789abcdef"), (r"^[0-9A-F]+$", "0123456789ABCDEF"),
             (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
             (r"^[0-9A-Za-z]+$", BASE62), (r"^[0-9A-Za-z+/]+$", BASE62 + "+/"),
             (r"^[0-9A-Za-z_-]+$", BASE62 + "-_"), (r".", BASE62 + "+/-_")]
FALSE_REJECTIONS = 0.05
P_STEPS = 1000


def matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Each match of the pattern with the gap before it, both as numbers of code points.

    ``value`` is the match itself or one group of it.
    """
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    listed = F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(p["gap"]).alias("gap"),
        F.length(p["match"]).alias("size"), p["value"].alias("value")))
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,size:int,value:string>>")
    return F.when(text.rlike(pattern), listed).otherwise(none)


def located(found: DataFrame) -> DataFrame:
    """``row, kind, start, end, value`` of the matches that count, in code points.

    Gaps and matches up to a place add up to its position.  Tokens that overlap a
    known form are left out: of the known forms that start before a token's end,
    none may end after its start.
    """
    upto = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = (found.select("row", F.explode("matches").alias("match")).select("row", "match.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto).cast("int"))
             .withColumn("start", F.col("end") - F.col("size")))
    known = F.col("kind") != RANDOM
    spans = spans.where((F.col("kind") > 0) | (F.length("value") >= ASSIGN_CHARS)).where(
        known | F.col("value").rlike("[A-Za-z]"))
    before = (Window.partitionBy("row").orderBy(F.when(known, F.col("start")).otherwise(F.col("end")), known)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("covered", F.max(F.when(known, F.col("end"))).over(before))
            .where(known | F.col("covered").isNull() | (F.col("covered") <= F.col("start")))
            .select("row", "kind", "start", "end", F.when(~known, F.col("value")).alias("value")))


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about four digits."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: str = "value") -> Column:
    """The combined p-value of three tests of a token against its inferred alphabet.

    The alphabet and the characters' places in it are bound to lambda variables,
    so that they are worked out once a token and not once a character.
    """
    token = F.col(value)
    alphabet = F.lit(ALPHABETS[-1][1])
    for pattern, letters in reversed(ALPHABETS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def tested(letters: Column) -> Column:
        places = F.transform(F.split(token, ""), lambda c: F.instr(letters, c).cast("double"))
        return F.transform(F.array(places), lambda p: combined_chance(p, F.length(letters).cast("double")))[0]

    return F.transform(F.array(alphabet), tested)[0]


def combined_chance(places: Column, size: Column) -> Column:
    """The p-value for places, from 1, in an alphabet of ``size`` characters."""
    n = F.size(places).cast("double")

    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda a, x: a + x)

    distinct = F.array_distinct(places)
    squares = total(F.transform(distinct, lambda v: F.pow(
        F.size(F.filter(places, lambda x: x == v)).cast("double"), F.lit(2.0))))
    chi = squares * size / n - n
    # Wilson-Hilferty: the cube root of chi-squared over its freedom is close to normal.
    free = size - 1
    uniform = upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3))
                          - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    neighbours = F.arrays_zip(F.slice(places, F.lit(1), F.size(places) - 1).alias("a"),
                              F.slice(places, F.lit(2), F.size(places) - 1).alias("b"))
    high = F.size(F.filter(places, lambda x: x > size / 2)).cast("double")
    low = n - high
    runs = 1 + F.size(F.filter(neighbours, lambda p: (p["a"] > size / 2) != (p["b"] > size / 2)))
    expected = 2 * high * low / n + 1
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    turning = 2 * upper_tail(F.abs(runs - expected) / spread)
    mean = (size + 1) / 2
    variance = (size * size - 1) / 12
    products = total(F.transform(neighbours, lambda p: (p["a"] - mean) * (p["b"] - mean)))
    serial = 2 * upper_tail(F.abs(products / variance / F.sqrt(n - 1)))
    return 1 - F.pow(1 - F.least(uniform, turning, serial, F.lit(1.0)), F.lit(3.0))


def rejection_limits(tokens: DataFrame) -> DataFrame:
    """Per length class, the largest p-value step at which tokens count as not random.

    Benjamini-Hochberg over a table of p-value steps: a class has at most
    P_STEPS rows, however many tokens there are.
    """
    steps = tokens.groupBy("length_class", "step").count()
    whole, upto = Window.partitionBy("length_class"), Window.partitionBy("length_class").orderBy("step")
    ruled = steps.withColumn("allowed", FALSE_REJECTIONS * F.sum("count").over(upto)
                             / F.sum("count").over(whole))
    return (ruled.where((F.col("step") + 1) / P_STEPS <= F.col("allowed"))
            .groupBy("length_class").agg(F.max("step").alias("limit")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``, with or without secrets.

    ``n_assign, n_access, n_hex`` count the known forms; ``spans`` lists
    ``kind:start:end`` of these and of random tokens that overlap none of them;
    ``base_sha256`` is a digest of the list without the random ones.  Positions
    are code points.  A null text is empty, repeated rows are judged one by one,
    other columns are ignored, and an empty table gives an empty result.  The work
    grows with the length of a text, however many matches it has.
    """
    text = F.col("__text")
    found = checkpointed(docs.select("doc_id", whole_text().alias("__text")).select(
        "doc_id", F.concat(matches(text, ASSIGN, 0, 2), matches(text, ACCESS, 1), matches(text, HEX, 2),
                           matches(text, TOKEN, RANDOM)).alias("matches"),
        F.monotonically_increasing_id().alias("row")), "secret-matches")
    spans = checkpointed(located(found), "secret-spans")

    tokens = spans.where(F.col("kind") == RANDOM)
    tokens = tokens.withColumn("length_class", F.floor(F.log2(F.length("value"))).cast("int")).withColumn(
        "step", F.least(F.floor(randomness() * P_STEPS), F.lit(P_STEPS - 1)).cast("int"))
    tokens = checkpointed(tokens.drop("value"), "tested-tokens")
    limits = rejection_limits(tokens)
    random = (tokens.join(small_side(limits), "length_class", "left")
              .where(F.col("limit").isNull() | (F.col("step") > F.col("limit"))))
    columns = ["row", "kind", "start", "end"]
    known = F.col("kind") != RANDOM
    span = F.struct("start", "kind", "end")
    listed = spans.where(known).select(*columns).union(random.select(*columns)).groupBy("row").agg(
        *[F.count_if(F.col("kind") == i).alias(f"n_{name}") for i, name in enumerate(KINDS[:RANDOM])],
        _listed(F.collect_list(F.when(known, span))).alias("base"), _listed(F.collect_list(span)).alias("spans"))
    return found.select("doc_id", "row").join(listed, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}") for name in KINDS[:RANDOM]],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_documents(spark, data_dir))
