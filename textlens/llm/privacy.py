"""Find personal data, and the words that reveal it, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.common import BROADCAST_ROWS, small
from textlens.session import materialize

#: Patterns of personal data, in the order in which kinds are listed.  Each
#: gives the leftmost matches without overlap.  Possessive quantifiers and the
#: look-behind keep the time linear in the length of a run of characters; \G
#: lets a match begin where the one before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = [*PATTERNS, TERM]
#: Letters that a term has at least, and the share of an entity's information
#: that it must give away.
TERM_LETTERS, DISCLOSURE = 3, 0.8
#: Standard errors for a one-sided confidence of 95 %, and the expected number
#: of words that may reveal an entity by chance alone.
CERTAINTY, BY_CHANCE = 1.645, 0.05
#: Array elements that are added up at a time: a longer array is put together
#: from pieces, since every addition copies its array.
PIECE = 256
SPANS = "array<struct<start:int,end:int,kind:int,text:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda text: F.lit(True),
    "ip": lambda text: F.forall(F.split(text, r"\."),
                                lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3)
    & F.forall(F.split(text, r"\."), lambda part: F.substring(F.concat(F.lit("00"), part), -3, 3).cast("int") <= 255),
    "card": lambda text: F.length(_digits(text)).between(12, 19) & _luhn(_digits(text)),
    "phone": lambda text: F.length(_digits(text)).between(9, 15),
}


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _steps(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]],
           piece: Callable[[Column, Column], Column] | None = None) -> Column:
    """Walk through an array with a position ``at``, from 0; returns the last position and what each step gives.

    ``step`` gets the position and an item and returns the next position and a
    value of type ``kind``.  With ``piece``, it also gets what ``piece`` makes
    of the position and the items of a piece of the array.
    """
    def state(at: Column, values: Column) -> Column:
        return F.struct(at.alias("at"), values.alias("values"))

    def over_piece(total: Column, number: Column) -> Column:
        part = F.slice(items, number * PIECE + 1, F.lit(PIECE))
        begin = F.struct(total["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("values"),
                         *([piece(total["at"], part).alias("piece")] if piece else []))

        def one(inner: Column, item: Column) -> Column:
            at, value = step(inner, item)
            return F.struct(at.alias("at"), F.concat(inner["values"], F.array(value)).alias("values"),
                            *([inner["piece"].alias("piece")] if piece else []))

        return _let(F.aggregate(part, begin, one), lambda done: state(
            done["at"], F.concat(total["values"], F.array(done["values"]))))

    pieces = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PIECE).cast("int"))
    return F.aggregate(pieces, state(F.lit(0), F.array().cast(f"array<array<{kind}>>")), over_piece,
                       lambda total: state(total["at"], F.flatten(total["values"])))


def find_spans(text: Column, pattern: Column, kind: int) -> Column:
    """All matches with their places in code points, end exclusive.

    The pieces between the matches and the matches themselves are added up
    from left to right, which gives every match its place.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def place(state: Column, part: Column) -> tuple[Column, Column]:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        return end, F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("text"))

    found = _let(parts, lambda parts: F.filter(
        _steps(parts, SPANS[6:-1], place)["values"], lambda span: span["text"].isNotNull()))
    return F.when(F.rlike(text, pattern), found).otherwise(F.array().cast(SPANS))


def _ordered(spans: Column) -> Column:
    """Spans by start, then kind."""
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"], s["text"])))
    return F.transform(keyed, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["text"].alias("text")))


def base_spans(text: Column) -> Column:
    """Valid e-mail addresses, IP addresses, card and phone numbers by start, then kind."""
    def valid(i: int, kind: str) -> Column:
        return F.filter(find_spans(text, F.lit(PATTERNS[kind]), i), lambda span: VALID[kind](span["text"]))

    return _ordered(F.concat(*[valid(i, kind) for i, kind in enumerate(PATTERNS)]))


def _terms(text: Column) -> Column:
    """Distinct lower-cased words of letters."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"\P{L}+")), lambda t: F.char_length(t) >= TERM_LETTERS)


def _least_share(part: Column, whole: Column) -> Column:
    """Lower confidence bound (Wilson) of the share that ``part`` of ``whole`` cases stands for."""
    share, z2 = part / whole, CERTAINTY ** 2
    error = CERTAINTY * F.sqrt(share * (1 - share) / whole + z2 / (4 * whole * whole))
    return (share + z2 / (2 * whole) - error) / (1 + z2 / whole)


def word_documents(docs: DataFrame) -> DataFrame:
    """In how many documents (``term_docs``) each ``term`` stands."""
    return (docs.select(F.explode(_terms(F.col("text"))).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("term_docs")))


def revealing_terms(docs: DataFrame, words: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Words that give away a protected entity wherever they stand (column ``term``).

    An entity is a value that was found as personal data.  Its information is
    how rare it is: log(N / n) for n of N documents.  A word reveals the
    pointwise mutual information of word and entity, estimated from the
    documents that hold both, however far apart.  Where that reaches the share
    ``disclosure`` of the entity's information, the word is a revealing term.
    Few documents say little about how often word and entity go together, so
    the lower confidence bound of that share is used; entities of any number
    of documents are protected.

    Among many words some share documents with an entity by chance.  So a word
    must stand with it in two different texts at least, and in so many that
    less than BY_CHANCE of all pairs of a word and an entity would do so by
    chance: the more words and entities there are, the more texts it takes.
    ``words`` is what ``word_documents`` gives.
    """
    held = materialize(
        docs.select("text", base_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
        .groupBy(F.xxhash64("text").alias("doc")).agg(
            F.count(F.lit(1)).alias("copies"), F.first(F.array_distinct("spans.text")).alias("entities"),
            F.first(_terms(F.col("text"))).alias("terms")))
    total = F.lit(float(docs.count()))
    places = held.select("doc", "copies", F.explode("entities").alias("entity"))
    # A word in more documents than this cannot reveal the entity.
    most = F.col("entity_docs") / F.pow(F.col("entity_docs") / total, F.lit(1 - disclosure))
    entities = materialize(places.groupBy("entity").agg(F.sum("copies").alias("entity_docs"), F.count(F.lit(1)).alias("texts"))
                           .withColumn("most", most))
    n_entities, widest = entities.agg(F.count(F.lit(1)), F.max("most")).first()
    rare = words.where((F.col("term_docs") <= (widest or 0.0)) & (F.col("term_docs") > 1))
    revealed = F.log(_least_share(F.col("both"), F.col("term_docs")) * total / F.col("entity_docs"))
    # Bound of the chance that so many of a word's documents are an entity's.
    expected = F.col("term_docs") * F.col("entity_docs") / total
    chance = F.col("texts") * (1 + F.log(expected / F.col("texts"))) - expected
    pairs = float(max(words.count() * n_entities, 1))
    return (held.select("doc", F.explode("terms").alias("term")).join(rare, "term")
            .join(places.join(entities.where("texts > 1").drop("texts"), "entity"), "doc")
            .where(F.col("term_docs") <= F.col("most"))
            .groupBy("entity", "entity_docs", "term", "term_docs").agg(F.sum("copies").alias("both"), F.count(F.lit(1)).alias("texts"))
            .where((F.col("texts") > 1) & (chance + F.log(F.lit(pairs / BY_CHANCE)) < 0))
            .where(revealed >= disclosure * F.log(total / F.col("entity_docs"))).select("term").distinct())


def _term_spans(docs: DataFrame, words: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of revealing terms in the texts that hold some: ``row_id``, ``row_key`` and ``terms``."""
    # Fewer than BROADCAST_ROWS words can be in more documents than this; those
    # that reveal nothing are most of all text and are left out before the join.
    often = (words.agg(F.sum("term_docs")).first()[0] or 0) / BROADCAST_ROWS
    common = words.where(F.col("term_docs") > often).join(terms, "term", "left_anti").select("term")
    texts = docs.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"), "text")
    # Each text that holds revealing terms gets a pattern of just those.
    patterns = materialize(
        texts.select("row_id", "row_key", F.explode(_terms(F.col("text"))).alias("term"))
        .join(F.broadcast(common), "term", "left_anti").join(small(terms), "term").groupBy("row_id", "row_key")
        .agg(F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.collect_set("term"), "|"),
                      F.lit(r")(?!\p{L})")).alias("pattern")))
    found = find_spans(F.col("text"), F.col("pattern"), KINDS.index(TERM))
    same = texts.row_id.eqNullSafe(patterns.row_id) & (texts.row_key == patterns.row_key)
    return (texts.join(small(patterns), same).select(texts.row_id, texts.row_key, found.alias("terms"))
            .groupBy("row_id", "row_key").agg(F.first("terms").alias("terms")))


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``spans`` to the columns of ``docs``: where each whole ``text`` holds personal data.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (an
    index of KINDS) and ``text``; spans are ordered by start, then kind.
    Besides the patterns' matches there are revealing terms (see there) that no
    match overlaps.  Null and empty texts have no spans, repeated rows equal
    ones, very long texts are searched whole; an input column ``spans`` is
    replaced; an empty table gives an empty one.  With ``carry``, only these
    columns are returned; texts then stay where they are read unless they hold
    revealing terms.
    """
    docs = docs.drop("spans")
    words = materialize(word_documents(docs))
    terms = materialize(revealing_terms(docs.select("text"), words, disclosure))
    kept = F.struct(*(carry or docs.columns)).alias("row")
    rows = docs.select(kept, F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), base_spans(F.col("text")).alias("base"))
    if terms.isEmpty():
        return rows.select("row.*", F.col("base").alias("spans"))
    found = materialize(_term_spans(docs, words, terms))
    rows = rows.join(small(found), rows.id.eqNullSafe(found.row_id) & (rows.key == found.row_key), "left")
    apart = F.filter("terms", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return rows.select("row.*", _ordered(F.concat("base", F.coalesce(apart, F.array().cast(SPANS)))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, such as ``[EMAIL]``."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def cut_out(at: Column, part: Column) -> Column:
        """The text from ``at`` to the last of the spans, so that each step looks at a short piece."""
        return F.struct(at.alias("start"), F.substring(text, at + 1, F.array_max(part["end"]) - at).alias("text"))

    def step(state: Column, span: Column) -> tuple[Column, Column]:
        piece, inside = state["piece"], span["start"] < state["at"]
        before = F.substring(piece["text"], state["at"] - piece["start"] + 1, span["start"] - state["at"])
        return (F.greatest(state["at"], span["end"]),
                F.when(inside, "").otherwise(F.concat(before, F.get(names, span["kind"]))))

    def put_together(done: Column) -> Column:
        return F.concat(F.array_join(done["values"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))

    return _let(spans, lambda spans: F.when(F.size(spans) > 0, _let(
        _steps(spans, "string", step, cut_out), put_together)).otherwise(text))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, carry=["doc_id"])
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
