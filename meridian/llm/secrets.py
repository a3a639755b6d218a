"""Find credentials in texts: known forms by pattern, unknown ones by their entropy.

A long run of token characters is a candidate.  A window slides over it, and the Shannon entropy
of the characters in the window is kept up to date from their counts: one character enters, one
leaves.  A candidate whose highest window reaches the threshold of its character class is a
secret, unless an allow-list pattern explains it.  Where a known form covers a part of a
candidate, such as an id in front of a token, the parts beside it are candidates of their own.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.matches import let, match_spans
from meridian.llm.text import read_documents, whole

# Known forms, in the order in which spans with the same start are listed: pattern, group, least length of the group.
KNOWN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = (*KNOWN, "entropy")

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Characters in a window: as many as the candidate has, within these bounds.
SHORTEST, WINDOW = 16, 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
# Bits per character that a window must reach, for windows of 16 to 20 characters, by a pattern of the whole
# candidate.  Of random strings of each class (16, 36 and 62 characters), 1% stay below in a single window.
CLASSES = ((r"^(?:[0-9a-f]+|[0-9A-F]+)$", (2.65, 2.72, 2.79, 2.84, 2.90)),
           (r"^(?:[0-9A-Z]+|[0-9a-z]+)$", (3.14, 3.21, 3.28, 3.32, 3.40)),
           (r"", (3.32, 3.45, 3.50, 3.57, 3.64)))
# A word, also several joined by their capitals and with up to four digits behind, or a number.
WORD = r"(?:(?:[A-Z]?[a-z]+|(?:[A-Z]?[a-z]+)?(?:[A-Z]+[a-z]{2,})++|[A-Z]+)[0-9]{0,4}|[0-9]+)(?![0-9A-Za-z])"
# Long runs that are no secrets: words and numbers, also joined by separators, and UUIDs.
ALLOWED = (rf"^(?:[+/_-]*{WORD})++[+/_-]*=*$", r"^[0-9+/_=-]+$", r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")


def highest_entropy(value: Column, window: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def step(a: Column, i: Column) -> Column:
        enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(0))
        n_in, n_out = F.get(a["counts"], enters), F.get(a["counts"], leaves)
        total = a["total"] + F.when(enters == leaves, F.lit(0.0)).otherwise(
            weight(n_in + 1) - weight(n_in) + F.when(leaves > 0, weight(n_out - 1) - weight(n_out)).otherwise(F.lit(0.0)))
        counts = F.transform(a["counts"], lambda n, c: n + (c == enters).cast("int") - ((c == leaves) & (c > 0)).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(i >= window - 1, F.least(a["least"], total)).otherwise(a["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float("inf")).alias("least"))
    # The entropy is log2(window) less the weights of the counts over the window's length.
    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, step,
                       lambda a: F.log2(window.cast("double")) - a["least"] / window)


def _at_least(spans: Column, chars: int) -> Column:
    return F.filter(spans, lambda s: F.length(s["value"]) >= chars)


def _count_of(spans: str, rank: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == rank)).cast("bigint")


def _labelled(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end")))


def _beside_known(s: Column) -> Column:
    """The candidate ``s``, or what is long enough of it beside the spans in ``known_spans``."""
    def blank(value: Column, k: Column) -> Column:
        low, high = F.greatest(k["start"] - s["start"], F.lit(0)), F.least(k["end"], s["end"]) - s["start"]
        return F.overlay(value, F.repeat(F.lit(" "), high - low), low + 1, high - low)

    def parts(known: Column) -> Column:
        # A separator next to a known form belongs to neither side.
        rest = F.regexp_replace(F.aggregate(known, s["value"], blank), "(?<=\\x20)[/_-]|[/_-](?=\\x20)", " ")
        return F.transform(match_spans(rest, CANDIDATE), lambda r: F.struct(
            (s["start"] + r["start"]).alias("start"), (s["start"] + r["end"]).alias("end"), r["value"].alias("value")))

    return let(F.filter("known_spans", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
               lambda known: F.when(F.size(known) == 0, F.array(s)).otherwise(parts(known)))


def with_secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with columns ``known_spans`` and ``secret_spans`` of ``(start, kind, end)``.

    ``kind`` is a position in ``KINDS``; places count code points and ``end`` is exclusive.
    ``secret_spans`` holds the known forms and what the entropy adds, by start, then kind.
    Null and empty texts have no spans.  Columns of these names are replaced.
    """
    text = whole(text_col)
    found = []
    for rank, (pattern, group, least) in enumerate(KNOWN.values()):
        found.append(_labelled(_at_least(match_spans(text, pattern, group), least), rank))
    out = docs.withColumn("known_spans", F.array_sort(F.concat(*found)))

    def suspicious(s: Column) -> Column:
        value = s["value"]
        allowed = reduce(or_, [F.rlike(value, F.lit(p)) for p in ALLOWED])

        def random(key: Column) -> Column:
            window = F.least(F.length(key), F.lit(WINDOW))
            cutoffs = reduce(lambda rest, c: F.when(F.rlike(key, F.lit(c[0])), F.array(*map(F.lit, c[1]))).otherwise(rest),
                             reversed(CLASSES), F.lit(None).cast("array<double>"))
            return highest_entropy(key, window) >= F.get(cutoffs, window - SHORTEST)

        # Nested, so that the entropy is computed only for what is left.  Padding is not part of the random text.
        return F.when(allowed, F.lit(False)).otherwise(let(F.rtrim(value, F.lit("=")), random))

    extra = _labelled(F.filter(F.flatten(F.transform(match_spans(text, CANDIDATE), _beside_known)), suspicious), len(KNOWN))
    return out.withColumn("secret_spans", F.array_sort(F.concat("known_spans", extra)))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the known forms and all spans, for every row of ``documents``."""
    found = with_secret_spans(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", *[_count_of("known_spans", rank).alias(f"n_{name}") for rank, name in enumerate(KNOWN)],
        F.sha2(_listed("known_spans"), 256).alias("base_sha256"), _listed("secret_spans").alias("spans"))
