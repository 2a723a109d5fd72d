"""Finding evaluation questions in training texts, also with other names and numbers.

Texts become templates: lower-case words, with names (runs of capitalised
words), numbers and units after numbers replaced by typed placeholders. All windows of
``WINDOW`` template words are hashed and joined, so any run of WINDOW shared
words gives a match. Questions are also indexed without name placeholders, so that
shouted or lower-case copies match too.

A match only proposes how a question may lie over a document. The two are then
compared word by word: at least ``LEAST_WORDS`` template words must agree (all,
if the question is shorter), and every name, number or unit of the question
must stand for one and the same value of the document wherever it occurs. That
accepts a question with its parameters changed and rejects chance likeness.

Questions copied word for word are found by themselves, however short they are
and however they are capitalised. The plain words of a question are cut into
windows that cover it, a short question being one window. A document in which
all of them lie at the right distances holds the question.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.llm import inputs
from rallyline.llm.columns import small_side
from rallyline.operators.evaluate import computed_once

WINDOW = 6
LEAST_WORDS = 13
BROADCAST_WINDOWS = 1_000_000  # some 30 MB

# Placeholders are private-use characters, which texts have no reason to hold. Repeated groups are
# possessive, since Java needs stack for every repeat of others and long runs would overflow it.
NAME, NUMBER, UNIT = "", "", ""
CAPITALISED = r"\p{Lu}\p{L}*\p{Ll}\p{L}*"
NAME_PATTERN = rf"(?<!\p{{L}}){CAPITALISED}(?:\s+{CAPITALISED})*+"
NUMBER_PATTERN = r"\p{N}+(?:[.,:/]\p{N}+)*+"
# Units of length, weight, time, volume, speed, temperature, data and money that follow a number.
UNITS = """
mm cm m km inch inches foot feet ft yard yards mile miles mg g kg ton tons tonne tonnes gram grams kilogram kilograms
ounce ounces oz pound pounds lb lbs ms s sec second seconds min minute minutes h hour hours day days week weeks month
months year years ml l litre litres liter liters gallon gallons metre metres meter meters kph mph percent degrees kb mb
gb tb cent cents dollar dollars euro euros usd eur
""".split()


def _template(text: Column, names: bool) -> Column:
    """The template words of a text, in order."""
    text = F.regexp_replace(text, NAME_PATTERN, NAME) if names else text
    text = F.regexp_replace(F.lower(text), NUMBER_PATTERN, NUMBER)
    text = F.regexp_replace(text, f"({NUMBER}[ -]?)(?:{'|'.join(UNITS)})(?!\\p{{L}})", f"$1{UNIT}")
    return F.regexp_extract_all(text, F.lit(rf"\p{{L}}+|[{NAME}{NUMBER}{UNIT}]"), F.lit(0))


def _values(text: Column, names: bool = False) -> Column:
    """What stands in the text for each of its template words; a name is one value of one or more words."""
    if not names:
        return F.regexp_extract_all(F.lower(text), F.lit(rf"{NUMBER_PATTERN}|\p{{L}}+"), F.lit(0))
    marked = F.lower(F.regexp_replace(text, NAME_PATTERN, f"{NAME}$0{NAME}"))
    found = F.regexp_extract_all(marked, F.lit(rf"{NAME}[^{NAME}]+{NAME}|{NUMBER_PATTERN}|\p{{L}}+"), F.lit(0))
    return F.transform(found, lambda v: F.replace(v, F.lit(NAME), F.lit("")))


def _runs(words: Column, length: int) -> Column:
    """``at`` (from 0) and ``hash`` of every run of ``length`` words."""
    last = F.size(words) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, length)).alias("hash")))


def exact_copies(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, item_words``: questions whose words, case aside, stand in a document in a row.

    ``docs`` has doc_id, text_key and text, ``questions`` item_id and text.
    """
    # Numbers are cheaper to cut and to hash than words.
    hashed = F.transform(_values(F.col("text")), lambda w: F.xxhash64(w))
    size, last = F.size("words"), F.size("words") - WINDOW
    starts = F.when(last < 0, F.array(F.lit(0))).otherwise(
        F.array_union(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(WINDOW)), F.array(last))
    )
    pieces = (
        computed_once(questions.select("item_id", hashed.alias("words"))).where(size > 0)
        .select("item_id", "words", F.xxhash64("words").alias("item_key"), size.alias("item_words"),
                F.size(starts).alias("pieces"), F.explode(starts).alias("item_at"))
        .select("item_id", "item_key", "item_words", "pieces", "item_at",
                F.xxhash64(F.slice("words", F.col("item_at") + 1, WINDOW)).alias("hash"))
        .distinct()
    )
    known = small_side(pieces, BROADCAST_WINDOWS)
    # At most WINDOW numbers.
    lengths = [r[0] for r in known.select(F.least("item_words", F.lit(WINDOW))).distinct().collect()]
    runs = F.concat(*[_runs(F.col("words"), n) for n in sorted(lengths) or [WINDOW]])
    probes = computed_once(docs.select("doc_id", "text_key", hashed.alias("words"))).select(
        "doc_id", "text_key", F.inline(runs)
    )
    return (
        probes.join(known, "hash")
        .groupBy("doc_id", "text_key", "item_id", "item_key", "item_words", "pieces", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count_distinct("item_at").alias("found"))
        .where("found = pieces")
        .select("doc_id", "text_key", "item_id", "item_words")
    )


def question_templates(questions: DataFrame) -> DataFrame:
    """``item_id, names, words, values`` for each question (item_id, text), with and without name placeholders."""
    forms = [
        questions.select("item_id", F.lit(names).alias("names"), _template(F.col("text"), names).alias("words"),
                         _values(F.col("text"), names).alias("values"))
        for names in (True, False)
    ]
    return forms[0].union(forms[1])


def leaks(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, words_shared, item_words, changed``: the questions found in each document.

    ``docs`` has doc_id and text, ``questions`` item_id and text. ``text_key``
    is the text's xxhash64 and tells rows that share a doc_id apart; repeated
    rows give one. ``changed`` says that a name, number or unit differs. Null
    and empty texts hold no leak. A question of fewer than WINDOW
    template words is found only if it is copied word for word; one of a single
    word is found wherever that word stands.
    """
    questions = questions.where("text is not null")
    templates = question_templates(questions).checkpoint()
    literal = F.size(F.filter(F.slice("words", F.col("w.at") + 1, WINDOW), lambda x: ~x.isin(NAME, NUMBER, UNIT)))
    windows = (
        templates.select("item_id", "names", "words", F.explode(_runs(F.col("words"), WINDOW)).alias("w"))
        .where(literal >= WINDOW // 2)
        .select("item_id", "names", F.col("w.at").alias("item_at"), "w.hash")
        .distinct()
    )
    known = small_side(windows, BROADCAST_WINDOWS)

    keyed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    probes = (
        computed_once(keyed.select("doc_id", "text_key", _template(F.col("text"), names=True).alias("words")))
        .select("doc_id", "text_key", F.inline(_runs(F.col("words"), WINDOW)))
    )
    placed = probes.join(known, "hash").select(
        "doc_id", "text_key", "item_id", "names", (F.col("at") - F.col("item_at")).alias("shift")
    ).distinct().checkpoint()

    # Only texts that a question may lie in are moved.
    wanted = small_side(placed.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct(), BROADCAST_WINDOWS)
    held = keyed.join(wanted, keyed["doc_id"].eqNullSafe(wanted["id"]) & (keyed["text_key"] == wanted["key"]), "left_semi")
    d, p, q = held.alias("d"), placed.alias("p"), templates.alias("q")
    laid = (
        p.join(q, (F.col("p.item_id").eqNullSafe(F.col("q.item_id"))) & (F.col("p.names") == F.col("q.names")))
        .join(d, F.col("p.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("p.text_key") == F.col("d.text_key")))
        .select("p.doc_id", "p.text_key", "p.item_id", "p.names", "shift", "words", "values",
                _template(F.col("d.text"), names=True).alias("doc_words"), _values(F.col("d.text"), names=True).alias("doc_values"))
    )
    places = F.sequence(F.lit(0), F.size("words") - 1)
    agreeing = F.filter(places, lambda i: _at("doc_words", i + F.col("shift")) == _at("words", i))
    # The form without name placeholders is for copies in which no word looks like a name.
    own_form = F.col("names") | ~F.exists(places, lambda i: F.coalesce(_at("doc_words", i + F.col("shift")) == NAME, F.lit(False)))
    slots = F.flatten(F.transform(F.filter("agreeing", lambda i: _at("words", i).isin(NAME, NUMBER, UNIT)), _slots))
    consistent = F.size(F.array_distinct("slots")) == F.size(F.array_distinct(F.transform("slots", lambda s: s["asked"])))
    found = computed_once(computed_once(laid).where(own_form).withColumn("agreeing", agreeing))
    found = computed_once(found.withColumn("slots", slots))
    # A name counts as many words as it has on the side where it is shorter.
    shared = F.aggregate("agreeing", F.lit(0), lambda n, i: n + F.least(_length(_at("values", i)), _length(_at("doc_values", i + F.col("shift")))))
    item_words = F.aggregate("values", F.lit(0), lambda n, v: n + _length(v))
    found = computed_once(found.withColumn("shared", shared).withColumn("all_words", item_words))
    whole = (F.size("agreeing") == F.size("words")) & (2 * F.col("shared") >= F.col("all_words"))
    enough = (F.col("shared") >= LEAST_WORDS) | whole
    changed = F.exists("slots", lambda s: s["asked"] != s["found"])
    match = F.struct(F.col("shared").alias("words_shared"), (~changed).alias("same"), F.col("all_words").alias("n"))
    copied = F.struct(F.col("item_words").alias("words_shared"), F.lit(True).alias("same"), F.col("item_words").alias("n"))
    key = ["doc_id", "text_key", "item_id"]
    matches = found.where(enough & consistent).select(*key, match.alias("match")).union(
        exact_copies(keyed, questions).select(*key, copied.alias("match"))
    )
    return matches.groupBy(*key).agg(F.max("match").alias("b")).select(
        "doc_id", "text_key", "item_id", "b.words_shared", F.col("b.n").alias("item_words"), (~F.col("b.same")).alias("changed")
    )


def _length(value: Column) -> Column:
    """The number of words of a value."""
    return F.size(F.split(value, r"\s+"))


def _slots(i: Column) -> Column:
    """``asked`` and ``found`` for the value at place ``i`` of a question: also word by word if both sides have as many words."""
    asked, found = _at("values", i), _at("doc_values", i + F.col("shift"))
    words, others = F.split(asked, r"\s+"), F.split(found, r"\s+")
    pairs = F.zip_with(words, others, lambda a, b: F.struct(a.alias("asked"), b.alias("found")))
    # Capitalised words around a question join the name at its edge, which therefore binds no other place.
    edge = (i == 0) | (i == F.size("words") - 1)
    longer = F.contains(F.concat(F.lit(" "), F.array_join(others, " "), F.lit(" ")), F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")))
    name = F.when(edge, F.concat(asked, F.lit(NAME), i.cast("string"))).otherwise(asked)
    whole = F.array(F.struct(asked.alias("asked"), found.alias("found")))
    return (
        F.when(F.size(words) == F.size(others), F.concat(pairs, whole))
        .when(longer, F.transform(words, lambda a: F.struct(a.alias("asked"), a.alias("found"))))
        .otherwise(F.array(F.struct(name.alias("asked"), found.alias("found"))))
    )


def _at(array: str, index: Column) -> Column:
    """The element at ``index`` from 0, null outside the array."""
    return F.when(index >= 0, F.get(F.col(array), index))


def drop_leaks(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any more columns) that hold none of the questions, unchanged."""
    found = leaks(docs, questions).select(F.col("doc_id").alias("leak_id"), "text_key").distinct()
    d, f = docs.alias("d"), found.alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.leak_id")) & (F.xxhash64("d.text") == F.col("f.text_key"))
    return d.join(f, same, "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items found in the documents, one row per document and item."""
    return leaks(inputs.documents(spark, base_dir), inputs.benchmark(spark, base_dir)).drop("text_key")
