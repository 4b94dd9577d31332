"""Personal data in texts, and the words that give it away.

Four kinds of personal data are found by pattern: e-mail and IP addresses,
payment cards and phone numbers.  Each value is a protected entity.  Leaving out
the value is not enough if other words of the text still point to it, so the
corpus is asked how strongly they do: the information that a term gives about an
entity is their pointwise mutual information, and the term discloses the entity
fully when that reaches the entity's own information content.  Terms above a
first share of it are generalised in the entity's documents, those above a second
are removed.

All of it is DataFrame expressions; only documents that hold an entity take part
in the joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shared import stored

# A match may begin only where a run of its characters begins or the last match
# ended, and takes whole runs at once: the same matches as the plain patterns
# email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
# ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
# card   [0-9]([\x20-]?[0-9])+          phone  \+[0-9][\x20().0-9-]+[0-9]
# but in time linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}
GENERAL_TERM, NO_TERM = "[TERM]", ""

CONTEXT_WORDS = 8  # on each side of an entity
LEAST_CONTEXTS = 4  # different ones in which a term stands with an entity; fewer are no evidence
SKETCHES = 3  # of each text, to tell different texts from edited copies
GENERALISE_AT, REMOVE_AT = 0.8, 0.95  # disclosed share of the entity's information

BLOCK = 64

_SPACE = r"[\x20\x09-\x0D]+"
_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"  # this order sorts by place, then kind


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array in pieces of ``BLOCK`` items.

    What runs along a long array step by step copies all it has made at each
    step.  Within pieces that stays little, and only a sum or a
    maximum of each piece has to be carried on to the next ones.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(BLOCK)))


def find_spans(text: Column, pattern: Column, kind: int) -> Column:
    """Matches of a pattern with their places, in code points, end exclusive."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("bigint"))

    def place(seen: Column, item: Column) -> Column:
        begin = seen["at"] + item["gap"]
        end = begin + F.length(item["value"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    def placed(blocks: Column, sizes: Column) -> Column:
        def of_block(block: Column, number: Column) -> Column:
            at = F.aggregate(F.slice(sizes, F.lit(1), number), F.lit(0).cast("bigint"), lambda n, size: n + size)
            start = F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans"))
            return F.aggregate(block, start, place, lambda seen: seen["spans"])

        return F.flatten(F.transform(blocks, of_block))

    def size(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("bigint"), lambda n, item: n + item["gap"] + F.length(item["value"]))

    pairs = _with(matches, lambda m: F.zip_with(
        m, F.slice(between, F.lit(1), F.size(m)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap"))))
    return _with(pairs, lambda p: _with(_blocks(p), lambda blocks: _with(F.transform(blocks, size), lambda sizes: placed(blocks, sizes))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(seen: Column, digit: Column) -> Column:
        value = digit.cast("int") * F.when(seen["double"], 2).otherwise(1)
        return F.struct((seen["sum"] + value - F.when(value > 9, 9).otherwise(0)).alias("sum"), (~seen["double"]).alias("double"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, lambda s, d: F.when(d == "", s).otherwise(add(s, d)), lambda s: s["sum"] % 10 == 0)


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match must fulfil besides its pattern."""
    if kind == "ip":
        byte = F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return lambda span: F.forall(F.split(span["value"], r"\."), lambda part: F.regexp_like(part, byte))
    if kind == "card":
        return lambda span: F.length(_digits(span["value"])).between(14, 19) & _luhn(_digits(span["value"]))
    if kind == "phone":
        return lambda span: F.length(_digits(span["value"])).between(10, 15)
    return lambda span: F.lit(True)


def entity_spans(text: Column) -> Column:
    """All personal data of a text by place, then kind; empty for null."""
    hint = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        possible = hint.get(kind, F.lit(True)) & F.regexp_like(text, F.lit(r"[0-9@]"))
        spans = F.filter(find_spans(text, F.lit(pattern), number), _valid(kind))
        found.append(F.when(possible, spans).otherwise(F.array().cast(_SPANS)))
    return F.array_sort(F.concat(*found))


def sanitise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with spans (start, end, kind, value, replacement) and safe_text; such columns are replaced.

    ``kind`` counts through ``KINDS``; ``term`` spans are words that disclose an
    entity of the same text.  A null text has no spans and stays null; a text
    without personal data stays as it is.
    """
    # All own columns lie in one, so that they can have any name.
    rows = docs.drop("spans", "safe_text").select(F.struct("*").alias("row"))
    text = F.col("row").getField(text_column)
    suspect = F.coalesce(F.regexp_like(text, F.lit("[0-9@]")), F.lit(False))
    marked = rows.where(suspect).withColumn("entities", entity_spans(text))
    holding = marked.where(F.size("entities") > 0).withColumn("key", F.md5(text))
    # Stored, so that its size is known: while it is small no text has to be shuffled to meet it.
    terms = stored(disclosing_terms(rows.select(text.alias("text")), holding.select(text.alias("text"), "key", "entities")), "term-spans")
    joined = holding.join(terms, "key", "left").drop("key")
    quiet = rows.where(~suspect).withColumn("entities", F.array().cast(_SPANS))
    rest = quiet.unionByName(marked.where(F.size("entities") == 0))
    none = F.lit(None).cast("array<string>")
    both = joined.unionByName(rest.withColumn("general", none).withColumn("removed", none))
    spans = F.array_sort(F.concat(
        F.transform("entities", lambda s: s.withField("replacement", _placeholder(s["kind"]))),
        _term_spans(text, F.col("general"), GENERAL_TERM), _term_spans(text, F.col("removed"), NO_TERM)))
    out = both.select("row", spans.alias("spans"))
    safe = F.when(F.size("spans") > 0, _replaced(text, F.col("spans"))).otherwise(text)
    return out.select("row", "spans", safe.alias("safe_text")).select("row.*", "spans", "safe_text")


def _placeholder(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in PLACEHOLDERS.values()]), kind + 1)


def _term_spans(text: Column, terms: Column, replacement: str) -> Column:
    """Places of whole words in a text, each with the replacement."""
    words = F.concat_ws("|", F.transform(terms, lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E"))))
    pattern = F.concat(F.lit(r"(?i)(?<![^\x20\x09-\x0D])(?:"), words, F.lit(r")(?![^\x20\x09-\x0D])"))
    found = F.transform(find_spans(text, pattern, len(PATTERNS)), lambda s: s.withField("replacement", F.lit(replacement)))
    return F.when(F.size(terms) > 0, found).otherwise(F.array().cast(_SPANS.replace("value:string", "value:string,replacement:string")))


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced; of spans that overlap, the first one's replacement stands for all."""
    zero = F.lit(0).cast("bigint")

    def cut(source: Column, start: Column, end: Column) -> Column:
        return F.substring(source, (start + 1).cast("int"), F.greatest(end - start, zero).cast("int"))

    def furthest(ends: Column) -> Column:
        return F.coalesce(F.array_max(ends), zero)

    def of_block(block: Column, before: Column) -> Column:
        """The text from ``before``, where all earlier spans have ended, to the end of the block's spans."""
        def step(seen: Column, span: Column) -> Column:
            added = F.concat(cut(seen["source"], seen["at"] - before, span["start"] - before), span["replacement"])
            return F.struct(
                F.greatest(seen["at"], span["end"]).alias("at"), seen["source"].alias("source"),
                F.when(span["start"] >= seen["at"], F.concat(seen["done"], added)).otherwise(seen["done"]).alias("done"))

        source = cut(text, before, furthest(F.transform(block, lambda s: s["end"])))
        start = F.struct(before.alias("at"), source.alias("source"), F.lit("").alias("done"))
        return F.aggregate(block, start, step, lambda seen: seen["done"])

    def joined(blocks: Column, ends: Column) -> Column:
        done = F.transform(blocks, lambda block, k: _with(furthest(F.slice(ends, F.lit(1), k)), lambda before: of_block(block, before)))
        return F.concat(F.concat_ws("", done), cut(text, furthest(ends), F.length(text).cast("bigint")))

    return _with(_blocks(spans), lambda blocks: _with(
        F.transform(blocks, lambda block: furthest(F.transform(block, lambda s: s["end"]))), lambda ends: joined(blocks, ends)))


def disclosing_terms(texts: DataFrame, holding: DataFrame) -> DataFrame:
    """(key, general, removed): terms to generalise and to remove in each text that holds entities.

    All words of a text that holds an entity are candidates.  Shares are those of
    distinct texts: of all of them for a term, and of those around an entity for
    both together.  A term has to stand with the entity in several texts that
    differ as a whole or on both sides of the entity, so that copies of one
    document, edited or not, are no evidence.
    """
    around = stored(_contexts(holding), "entity-contexts")
    # No term has more contexts than its entity, so the words of all other texts can stay where they are.
    frequent = around.groupBy("entity").agg(_evidence().alias("contexts"), F.countDistinct("key").alias("with_entity")).where(
        F.col("contexts") >= LEAST_CONTEXTS)
    frequent = stored(frequent.drop("contexts"), "frequent-entities")
    around = stored(around.join(frequent.select("entity"), "entity", "left_semi"), "frequent-contexts")
    keys = stored(around.select("key").distinct(), "frequent-keys")
    words = F.array_distinct(F.split(F.lower("text"), _SPACE))
    terms = F.filter(words, lambda w: F.regexp_like(w, F.lit(r"^[^0-9@\\]*\p{L}{2}[^0-9@\\]*$")))
    beside = stored(
        holding.select("key", "text").join(keys, "key", "left_semi").select("key", F.explode(terms).alias("term")).distinct(),
        "entity-words")
    total = texts.agg(F.countDistinct(F.xxhash64("text"))).first()[0]

    def disclosed(with_term: str) -> Column:
        """The share of an entity's information that a term gives away."""
        return F.log(F.col("together") * total / (F.col(with_term) * F.col("with_entity"))) / F.log(total / F.col("with_entity"))

    # A term is in no fewer texts than in those beside entities.  That alone tells that common words disclose nothing.
    least = beside.groupBy("term").agg(F.count("*").alias("with_term"))
    support = (
        around.join(beside, "key").groupBy("entity", "term")
        .agg(_evidence().alias("contexts"), F.countDistinct("key").alias("together")).where(F.col("contexts") >= LEAST_CONTEXTS)
        .join(frequent.where(F.col("with_entity") < total), "entity").join(least, "term")
        .where(disclosed("with_term") >= GENERALISE_AT).drop("contexts", "with_term")
    )
    # Nor in fewer than in a part of all texts, which spares looking for the words of everyday in every text.
    for part in (64, 1):
        support = stored(support, "entity-terms")
        rare = stored(support.select("term").distinct(), "rare-terms")
        copies = texts.select("text", F.xxhash64("text").alias("copy")).where(F.pmod("copy", F.lit(part)) == 0)
        spread = (
            copies.select("copy", F.explode(words).alias("term")).join(rare, "term", "left_semi")
            .groupBy("term").agg(F.countDistinct("copy").alias("with_term")))
        support = support.join(spread, "term", "left").withColumn("share", disclosed("with_term")).where(
            F.col("with_term").isNull() | (F.col("share") >= GENERALISE_AT)).drop("with_term", *["share"] * (part > 1))
    found = support.select("entity", "term", "share")
    return (
        around.select("key", "entity").distinct().join(found, "entity").join(beside, ["key", "term"])
        .groupBy("key", "term").agg(F.max("share").alias("share")).groupBy("key").agg(
            F.collect_list(F.when(F.col("share") < REMOVE_AT, F.col("term"))).alias("general"),
            F.collect_list(F.when(F.col("share") >= REMOVE_AT, F.col("term"))).alias("removed"))
    )


def _evidence() -> Column:
    """Number of different contexts: by both sides of the entity, or by the sketches of the texts."""
    sides = F.least(F.countDistinct("left"), F.countDistinct("right"))
    return F.greatest(sides, *[F.countDistinct(f"sketch{k}") for k in range(SKETCHES)])


def _contexts(holding: DataFrame) -> DataFrame:
    """(entity, key, left, right, sketch0...): hashes of the words on either side of each entity, and of its text.

    The words of a side reach to the next value of the same kind at most.  A sketch is the least
    hash of all pairs of neighbouring words: texts that share most of their pairs mostly have the same one.
    """
    words = F.split(F.lower("text"), _SPACE)
    pairs = _with(words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b)))
    sketches = [F.array_min(F.transform("pairs", lambda h, k=k: F.xxhash64(h, F.lit(k)))).alias(f"sketch{k}") for k in range(SKETCHES)]

    def sides(gap: Column) -> Column:
        near = F.filter(F.split(F.lower(gap), _SPACE), lambda w: w != "")
        return _with(near, lambda w: F.struct(
            F.xxhash64(F.slice(w, F.lit(1), F.lit(CONTEXT_WORDS))).alias("right"),
            F.xxhash64(F.slice(F.reverse(w), F.lit(1), F.lit(CONTEXT_WORDS))).alias("left")))

    def of_kind(number: int, kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        gaps = F.transform(F.split("text", F.lit(pattern), -1), sides)
        each = _with(gaps, lambda g: F.zip_with(
            F.zip_with(found, g, lambda value, side: F.struct(value.alias("value"), side["left"].alias("left"))),
            F.slice(g, F.lit(2), F.size(g)),
            lambda match, side: F.struct(
                match["value"].alias("value"), F.xxhash64(F.lit(number), match["value"]).alias("entity"),
                match["left"].alias("left"), side["right"].alias("right"))))
        valid = F.filter(each, lambda s: s["value"].isNotNull() & _valid(kind)(s))
        return F.when(F.exists("entities", lambda s: s["kind"] == number), valid)

    none = F.array().cast("array<struct<value:string,entity:bigint,left:bigint,right:bigint>>")
    spans = F.concat(*[F.coalesce(of_kind(n, *kind), none) for n, kind in enumerate(PATTERNS.items())])
    each = holding.withColumn("pairs", pairs).select("key", *sketches, spans.alias("spans")).select(
        "key", *[f"sketch{k}" for k in range(SKETCHES)], F.explode("spans").alias("span"))
    return each.select("span.entity", "key", "span.left", "span.right", *[f"sketch{k}" for k in range(SKETCHES)]).distinct()
