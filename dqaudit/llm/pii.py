"""Personal data in texts: known shapes, and identifiers found by the words before them.

Email and IP addresses, card and phone numbers are found by shape. They seed a bootstrap:
a word that often stands right before a seed becomes a lexical pattern, and identifiers of
no known shape that follow a trusted pattern are personal data as well. Patterns and
instances are scored in turn over their shared graph for a few rounds. A pattern's score
sets its trusted uses against all uses of its word in the corpus, so everyday words never
qualify. Uses with the same words on both sides count once, so copies don't change a score;
all uses of a word are counted by a sketch.

Everything is expressed in built-in functions. Where a match lies follows from the lengths
of the matches and of the text between them, which takes two passes that only texts with a
match pay for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.exchange import join_small
from dqaudit.sources.storage import new_run_dir, store

# A match can begin only where its first run of characters does, or where the match before
# it ended (\G). Saying so, and never giving characters back, keeps long runs linear.
_LOCAL = r"[A-Za-z0-9._%+-]"
SHAPES = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word that holds a digit, with the word before it unless that holds one too.
_IDENTIFIER = r"(?<!\S)(?:[^\s0-9]++\s)?+[^\s0-9]*+[0-9]\S*+"

ROUNDS = 3
#: Distinct seeds that a pattern needs, and the share of its word's uses that must be trusted.
LEAST_SEEDS, LEAST_SHARE = 3, 0.3
_LEAST_DIGITS = 5
_PLACES = "array<struct<start:int,end:int>>"
_SPANS = "array<struct<start:int,end:int,match:string,before:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9; the sum ends in 0."""

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i))
    return total % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    count = F.length(_digits(match))
    if kind == "card":
        return F.when(count.between(13, 19), _passes_luhn(_digits(match))).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


#: Matches that are handled together, so that long lists are never copied for each entry.
_BLOCK = 128


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often ``result`` refers to it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _in_blocks(items: Column) -> Column:
    """A list that isn't empty, cut into lists of ``_BLOCK``."""
    return _with(items, lambda x: F.transform(F.sequence(F.lit(0), F.size(x) - 1, F.lit(_BLOCK)), lambda i: F.slice(x, i + 1, _BLOCK)))


def _running_sums(numbers: Column) -> Column:
    """The sum up to each entry of a list that isn't empty."""
    add = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    total = lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
    within = lambda block, before: F.aggregate(block, F.array(before), add, lambda sums: F.slice(sums, 2, F.size(block)))

    def join(blocks: Column) -> Column:
        before = F.aggregate(F.transform(blocks, total), F.array(F.lit(0)), add)
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), within))

    return _with(_in_blocks(numbers), join)


def _located(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, match, before), in code points; ``before`` is
    the last word between a match and the one before it."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def place(matches: Column) -> Column:
        gaps = F.slice(between, 1, F.size(matches))
        pairs = F.zip_with(matches, gaps, lambda m, gap: F.struct(m.alias("m"), (F.length(gap) + F.length(m)).alias("size"), F.regexp_extract(gap, r"(?<!\S)(\S*+)\s*+\z", 1).alias("before")))
        entry = lambda p, end: F.struct((end - F.length(p["m"])).alias("start"), end.alias("end"), p["m"].alias("match"), p["before"].alias("before"))
        return _with(pairs, lambda p: F.zip_with(p, _running_sums(F.transform(p, lambda x: x["size"])), entry))

    return _with(matches, lambda m: F.when(F.size(m) > 0, place(m)).otherwise(F.array().cast(_SPANS)))


def _with_seeds(identifiers: Column, base: Column) -> Column:
    """Each identifier with the word before it, and whether it overlaps a known span.

    Both lists are in order of place, so a block of identifiers is compared with the known
    spans between its ends only.
    """
    overlaps = lambda s, start, end: (s["start"] < end) & (start < s["end"])
    instance = lambda i: F.regexp_extract(i["match"], r"(\S+)$", 1)
    reach = lambda b: F.struct(F.get(b, F.lit(0))["start"].alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("items"))
    blocks = lambda items: F.when(F.size(items) > 0, F.transform(_in_blocks(items), reach))
    close = lambda known, b: F.flatten(F.transform(F.filter(known, lambda k: overlaps(k, b["start"], b["end"])), lambda k: k["items"]))
    near = _with(blocks(base), lambda known: F.transform(blocks(identifiers), lambda b: F.struct(b["items"].alias("items"), F.coalesce(close(known, b), F.array().cast(_PLACES)).alias("near"))))
    entry = lambda i, known: F.struct(
        F.lower(F.regexp_extract(i["match"], r"^([^\s0-9]+)\s", 1)).alias("context"), instance(i).alias("instance"), i["before"].alias("before"),
        (i["end"] - F.length(instance(i))).alias("start"), i["end"].alias("end"),
        F.exists(known, lambda s: overlaps(s, i["end"] - F.length(instance(i)), i["end"])).alias("seed"),
    )
    found = F.flatten(F.transform(near, lambda b: F.transform(b["items"], lambda i: entry(i, b["near"]))))
    return F.when(F.size(identifiers) > 0, F.filter(found, lambda i: (i["context"] != "") & (i["seed"] | (F.length(_digits(i["instance"])) >= _LEAST_DIGITS))))


def _valid(kind: str, spans: Column) -> Column:
    return F.transform(F.filter(spans, lambda s: _is_valid(kind, s["match"])), lambda s: F.struct(s["start"], s["end"]))


def _spell(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _totals(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of the words is used in all, estimated to about 5 per cent."""
    words = F.split("text", r"\s+")
    # The word before and the word after each word; none at the ends of a text.
    sides = F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), F.concat(words, F.array(F.lit(""))).alias("context"), F.slice(F.concat(words, F.array(F.lit(""), F.lit(""))), 2, F.size(words) + 1).alias("after"))
    around = docs.select(F.inline(sides)).select(F.lower("context").alias("context"), F.xxhash64("before", "after").alias("sides"))
    # A sketch for each word and task travels, not its uses.
    return join_small(around, contexts, "context", "inner", "context").groupBy("context").agg(F.approx_count_distinct("sides", 0.05).alias("total"))


def _trusted_patterns(seen: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The words whose followers are personal data, from ``seen`` (context, instance, before, seed)."""
    apart = seen.groupBy("context", "instance", "before").agg(F.max("seed").alias("seed"))
    graph = store(apart.groupBy("context", "instance").agg(F.max("seed").alias("seed"), F.count("*").alias("uses")), f"{folder}/graph")
    able = graph.filter("seed").groupBy("context").agg(F.count("*").alias("seeds")).filter(F.col("seeds") >= LEAST_SEEDS)
    able = store(able.select("context"), f"{folder}/contexts")
    totals = store(_totals(docs, able), f"{folder}/totals")
    edges = store(join_small(graph, totals, "context", "inner", "context"), f"{folder}/edges")
    known = edges.filter("seed").select("instance").distinct()
    for step in range(ROUNDS):
        # Uses of each pattern with a trusted instance against all uses of its word.
        scores = edges.join(known, "instance", "left_semi").groupBy("context").agg(F.count("*").alias("held"), F.sum("uses").alias("uses"), F.first("total").alias("total"))
        patterns = store(scores.filter((F.col("held") >= LEAST_SEEDS) & (F.col("uses") >= LEAST_SHARE * F.col("total"))).select("context"), f"{folder}/patterns-{step}")
        known = store(edges.filter("seed").select("instance").union(edges.join(patterns, "context", "left_semi").select("instance")).distinct(), f"{folder}/instances-{step}")
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each text holds personal data.

    Takes ``doc_id`` and ``text`` and doesn't look at further columns. Returns the number of
    matches of each shape, ``base``, their spans as kind:start:end in code points, and
    ``further``, the spans of identifiers found by context. A NULL or empty text has none.
    Every row is judged by its own text, whether or not others share its ``doc_id``.
    """
    folder = new_run_dir(docs.sparkSession, "personal-data")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    holds_digit = F.col("text").rlike("[0-9]")
    needs = {"email": F.col("text").contains("@"), "ip": holds_digit, "card": holds_digit, "phone": F.col("text").contains("+")}
    located = lambda need, pattern: F.when(need, _located(F.col("text"), pattern)).otherwise(F.array().cast(_SPANS))
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), *(_valid(k, located(needs[k], p)).alias(k) for k, p in SHAPES.items()), located(holds_digit, _IDENTIFIER).alias("identifiers"))
    found = store(found, f"{folder}/found")
    known = F.array_sort(F.concat(*SHAPES))
    seen = store(found.filter(F.size("identifiers") > 0).select("row", F.inline(_with_seeds(F.col("identifiers"), known))), f"{folder}/seen")
    patterns = _trusted_patterns(seen, docs, folder)
    new = join_small(seen.filter("NOT seed"), patterns, "context", "left_semi", "context").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("context"))
    both = join_small(found.drop("identifiers"), store(new, f"{folder}/further"), "row", "left")
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in SHAPES]
    return both.select(
        "doc_id", *counts, F.array_join(F.concat(*(_spell(k, F.col(k)) for k in SHAPES)), ",").alias("base"),
        F.coalesce(F.array_join(_spell("context", F.col("context")), ","), F.lit("")).alias("further"),
    )
