"""Finding and masking secrets in texts with Spark's own functions.

Three patterns find the secrets that announce themselves. The rest are found by how random they
look: a window slides along each candidate string, the counts of its characters are updated by
the one that leaves and the one that enters, and the window's Shannon entropy follows from
them. Each character class has its own threshold, because a random string of few symbols has
less entropy. Strings on the allow-list, such as placeholders, are left out, and so are file
paths: a slash is a base64 character too, so a path is told by its parts, which are words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_VALUE_CHARS = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"

WINDOW_CHARS = 20
#: Character classes: name, candidate strings (a digit and a letter at least), bits per character.
#: At most one in a hundred random strings of ``WINDOW_CHARS`` characters has less than these.
ENTROPY_CLASSES = (
    ("entropy_hex", r"\b(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}\b", 2.9),
    ("entropy_base64", r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9])"
                       r"[A-Za-z0-9+/_-]{20,}", 3.64),
)
#: The same for base64 candidates with letters of one case only, which have 36 symbols.
ONE_CASE_BITS = 3.4
#: Names made of words are not random, so they must have more.
WORDS_BITS = 3.9
#: Candidates that hold one of these are placeholders or alphabets, not secrets.
ALLOWED = r"(?i)example|sample|dummy|placeholder|xxxx|0123456|1234567|abcdefg|(.)\1{5}"
#: What names are made of: words, the last with or without a number, numbers, and parts of up to
#: three characters.
WORD = (r"(?:[A-Z]?[a-z]{2,}|[A-Z]{2,})(?:[0-9]{1,4}(?![A-Za-z0-9]))?"
        r"|(?<![A-Za-z0-9])(?:[0-9]+|[A-Za-z0-9]{1,3})(?![A-Za-z0-9])")

KINDS = ("assign", "access", "hex", *(name for name, _, _ in ENTROPY_CLASSES))
MASK = "[SECRET]"
NO_SPANS = "array<struct<start: int, kind_order: int, kind: string, end: int, value: string>>"


def _located(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """The matches of ``pattern`` from left to right, each with its place in code points.

    The text between matches gives the distances, so the places follow from adding up lengths.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"),
                        F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["found"].isNull(), state).otherwise(F.struct(
            end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])
                  ).otherwise(F.array().cast(NO_SPANS))


def window_entropy(value: Column, window: int = WINDOW_CHARS) -> Column:
    """The highest entropy, in bits per character, of any window of an ASCII string.

    With counts c of the window's w characters, the entropy is log2(w) - sum(c log2 c) / w. A
    step changes two counts, and so two terms of the sum. Strings shorter than the window give 0.
    """
    term = lambda c: F.when(c > 1, c * F.log2(F.greatest(c, F.lit(1)))).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        leaving, entering = step["leaving"], step["entering"]
        old, new = F.get(state["counts"], leaving), F.get(state["counts"], entering)
        after = F.when(leaving == entering, state["total"]).otherwise(
            state["total"] - term(old) + term(old - 1) - term(new) + term(new + 1))
        moved = F.transform(state["counts"], lambda c, code: c - (code == leaving).cast("int")
                            + (code == entering).cast("int"))
        return F.struct(moved.alias("counts"), after.alias("total"),
                        F.least(state["least"], after).alias("least"))

    def least_total(codes: Column) -> Column:
        counts = F.transform(F.sequence(F.lit(0), F.lit(127)), lambda code: F.size(
            F.filter(F.slice(codes, 1, window), lambda c: c == code)))
        total = F.aggregate(counts, F.lit(0.0), lambda s, c: s + term(c))
        first = F.struct(counts.alias("counts"), total.alias("total"), total.alias("least"))
        steps = F.arrays_zip(F.slice(codes, 1, F.size(codes) - window).alias("leaving"),
                             F.slice(codes, window + 1, F.size(codes)).alias("entering"))
        return F.aggregate(steps, first, slide, lambda s: s["least"])

    # An array of one, so that the codes are computed once and not at every step.
    codes = F.array(F.transform(F.split(value, ""), lambda c: F.ascii(c)))
    entropy = F.log2(F.lit(float(window))) - F.get(F.transform(codes, least_total), F.lit(0)) / window
    return F.when(F.length(value) >= window, entropy).otherwise(0.0)


def _is_random(kind: str, bits: float, value: Column) -> Column:
    """Whether a candidate's entropy reaches the limit for its characters, and it is no path."""
    if kind != "entropy_base64":
        return window_entropy(value) >= bits
    words = ~F.regexp_replace(value, WORD, "").rlike("[A-Za-z0-9]")
    one_case = (F.lower(value) == value) | (F.upper(value) == value)
    limit = F.when(words, WORDS_BITS).when(one_case, ONE_CASE_BITS).otherwise(bits)
    return ~(words & value.rlike("/.*/.*/")) & (window_entropy(value) >= limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``document``, with ``base`` and ``spans``: the secrets that
    the patterns found, and those with the random-looking strings added, sorted by place.

    A span has ``start`` and ``end`` (exclusive, in code points), ``kind`` and ``value``. An
    added span never overlaps one of the patterns'. A null text has no spans. Every row is
    searched by itself, so repeated rows give equal spans.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    assigned = F.filter(_located(text, ASSIGN, "assign", group=2),
                        lambda s: F.length(s["value"]) >= ASSIGN_VALUE_CHARS)
    base = F.array_sort(F.concat(assigned, _located(text, ACCESS, "access"),
                                 _located(text, HEX, "hex")))
    apart = lambda span: ~F.exists(F.col("base"), lambda b: (b["start"] < span["end"])
                                   & (span["start"] < b["end"]))

    def random_looking(kind: str, pattern: str, bits: float) -> Column:
        candidates = F.filter(_located(text, pattern, kind),
                              lambda s: apart(s) & ~s["value"].rlike(ALLOWED))
        return F.filter(candidates, lambda s: _is_random(kind, bits, s["value"]))

    added = [random_looking(*of_class) for of_class in ENTROPY_CLASSES]
    return (docs.select(F.struct("*").alias("document")).withColumn("base", base)
            .withColumn("spans", F.array_sort(F.concat("base", *added))))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret replaced by ``MASK`` and ``n_chars`` counted anew.

    Overlapping secrets share one mask. Texts without secrets stay as they are, nulls included.
    """
    text = F.col("document.text")

    def copy(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        masked = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit(MASK))
                        ).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), masked.alias("text"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), copy,
                         lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    found = F.size("spans") > 0
    document = F.col("document").withField("text", F.when(found, masked).otherwise(text))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.when(found, F.length(masked).cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars")))
    return find_secrets(docs).select(document.alias("document")).select("document.*")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        F.col("document.doc_id").alias("doc_id"), count("assign").alias("n_assign"),
        count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
