"""Personal data: fixed patterns, then identifiers found by the words around them.

Emails, network addresses, payment cards and phone numbers have patterns of their
own. What those find are seeds. Every seed and every other identifier-like string in
the corpus is tied to the word before it; words and strings form a graph. A word is trusted as far as
the strings after it are known personal data, a string as far as the words before
it are trusted, and the two are weighed in turn. Strings after words that end up
highly trusted are personal data too, though no pattern knows them.

Everything is DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.running import blocks, let, running
from farebox.llm.tables import read_table, stored

# The patterns never try again inside a run of characters that cannot match, so
# they take linear time on any text.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A word, a full stop if it is abbreviated, and what may stand between it and the string it introduces.
_WORD = r"(?<!\p{L})(\p{L}{2,24}+)\.?+"
_MARKS = "[ =:\"'(]"
#: The word at the end of the text before a string, and how far back that text must reach.
WORD_BEFORE, BEFORE = rf"{_WORD}{_MARKS}{{1,4}}+$", 32

#: At least seven digits in groups, as in "(415) 555-0123" or "DE89 3704 0044"; after a blank comes no lone digit and no network address.
_GROUPED = (r"[+(]{0,2}+[A-Za-z]{0,4}+[0-9]"
            r"(?:(?:[./-]|\)[ -]?+| [/-] | \(?+(?=[0-9]{2})(?![0-9]{1,3}+(?:\.[0-9]{1,3}+){3}))?+[0-9]){6,30}(?![A-Za-z0-9]|[@._%+/-][A-Za-z0-9])")
#: Eight or more characters without blanks, with "@" or at least three digits.
_SOLID = (r"\+?+(?=[A-Za-z0-9._%+-]++@[@._%+/-]*+[A-Za-z0-9]|(?:[A-Za-z@._%+/-]*+[0-9]){3})"
          r"[A-Za-z0-9][A-Za-z0-9@._%+/-]{6,}[A-Za-z0-9](?![A-Za-z0-9])")
#: A word, up to four separators, then an identifier-like string. A bracket around an area code belongs to the string.
CONTEXT = rf"{_WORD}(?:(?!\(\+?[0-9]{{1,5}}\)){_MARKS}){{1,4}}+({_GROUPED}|{_SOLID})"

ROUNDS = 3
#: A word is trusted from this share of known strings, among at least LEAST_SEEDS different ones.
TRUST, LEAST_SEEDS = 0.9, 5
#: A word or string is frequent with over 1 / SHARE of all edges or of all places; its rows go to PARTS tasks.
SHARE, PARTS = 200, 64

SPAN = "struct<start:int,rank:int,stop:int,kind:string>"


def _no_spans(kind: str = SPAN) -> Column:
    return F.expr(f"cast(array() as array<{kind}>)")


def luhn_valid(number: Column) -> Column:
    """Whether the digits of a number satisfy the Luhn checksum."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


#: Kinds in the order in which spans with the same start are listed: pattern, a sign that
#: every match has (to pass over other texts quickly), and the test a match must pass.
KINDS = {
    "email": (EMAIL, "@", lambda v: F.lit(True)),
    "ip": (ADDRESS, r"[0-9]\.[0-9]", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": (CARD, "[0-9][ -]?[0-9]", lambda v: _digits(v).between(12, 19) & luhn_valid(v)),
    "phone": (PHONE, r"\+[0-9]", lambda v: _digits(v).between(9, 15)),
}


def located(text: Column, pattern: str) -> Column:
    """Every match of a pattern: array of (start, stop, value, before), stop excluded; before: the end of the text between it and the last match."""
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda m, gap: F.struct(m.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(BEFORE)).alias("before")))
    stop = lambda at, m: at + m["gap"] + F.length(m["value"])
    return running(
        F.filter(found, lambda m: m["value"].isNotNull()), F.lit(0), stop, lambda at, m: F.struct(
            (at + m["gap"]).alias("start"), stop(at, m).alias("stop"), m["value"].alias("value"), m["before"].alias("before")),
        "struct<start:int,stop:int,value:string,before:string>")


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed kinds by start, then by kind, each with its value and the lower-case word before it, if any.

    Matches that fail their test are left out.
    """
    def of_kind(rank: int, kind: str) -> Column:
        pattern, sign, valid = KINDS[kind]
        spans = F.transform(
            F.filter(located(text, pattern), lambda m: valid(m["value"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                               m["stop"].alias("stop"), F.lit(kind).alias("kind"), m["value"].alias("value"),
                               F.lower(F.regexp_extract(m["before"], WORD_BEFORE, 1)).alias("word")))
        return F.when(text.rlike(sign), spans).otherwise(_no_spans(f"{SPAN[:-1]},value:string,word:string>"))

    found = [of_kind(rank, kind) for rank, kind in enumerate(KINDS)]
    return F.sort_array(F.concat(*found))


STRING = "struct<start:int,stop:int,value:string,word:string>"


def _touching(strings: Column, known: Column) -> Column:
    """Strings with seed, whether they touch known spans, and listed, whether one of those has a word of its own.

    One pass over the ends of both: a string touches the spans that are open where it
    starts and those that start before it stops. Strings must not overlap each other.
    """
    def end(at: Column, order: int, opens: int, worded: Column, string: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(order).alias("order"), F.lit(opens).alias("opens"),
                        worded.cast("int").alias("worded"), string.alias("string"))

    none, has_word = F.lit(None).cast(STRING), lambda k: k["word"] != ""
    ends = F.sort_array(F.concat(
        F.transform(strings, lambda s: end(s["stop"], 0, 0, F.lit(0), s)),
        F.transform(known, lambda k: end(k["stop"], 1, -1, -has_word(k).cast("int"), none)),
        F.transform(strings, lambda s: end(s["start"], 2, 0, F.lit(0), none)),
        F.transform(known, lambda k: end(k["start"], 3, 1, has_word(k), none))))

    def step(done: Column, e: Column) -> Column:
        """open: spans open now; met: those open at the last string's start or since."""
        def met(so_far: str, now: str, change: str) -> Column:
            return F.when(e["order"] == 2, done[now]).otherwise(done[so_far] + F.greatest(e[change], F.lit(0))).alias(so_far)

        return F.struct((done["open"] + e["opens"]).alias("open"), met("met", "open", "opens"),
                        (done["open_worded"] + e["worded"]).alias("open_worded"), met("met_worded", "open_worded", "worded"))

    start = F.struct(*(F.lit(0).alias(c) for c in ("open", "met", "open_worded", "met_worded")))
    judged = running(ends, start, step, lambda done, e: F.struct(
        e["string"].alias("string"), (done["met"] > 0).alias("seed"), (done["met_worded"] > 0).alias("listed")),
        f"struct<string:{STRING},seed:boolean,listed:boolean>")
    return F.filter(judged, lambda j: j["string"].isNotNull())


def context_strings(text: Column, known: Column) -> Column:
    """Known spans and other identifier-like strings, each with the lower-case word before it.

    seed: whether a string is, or touches, a known span. A string that touches a known
    span with a word of its own is not listed again.
    """
    def described(m):
        value = F.regexp_extract(m["value"], CONTEXT, 2)
        return F.struct((m["stop"] - F.length(value)).alias("start"), m["stop"].alias("stop"), value.alias("value"),
                        F.lower(F.regexp_extract(m["value"], r"^\p{L}+", 0)).alias("word"))

    def plain(s, seed):
        return F.struct(*(s[c].alias(c) for c in ("start", "stop", "value", "word")), seed.alias("seed"))

    seeds = F.transform(F.filter(known, lambda k: k["word"] != ""), lambda k: plain(k, F.lit(True)))
    others = let(F.transform(located(text, CONTEXT), described), lambda strings: F.when(
        (F.size(strings) > 0) & (F.size(known) > 0), F.transform(
            F.filter(_touching(strings, known), lambda j: ~j["listed"]), lambda j: plain(j["string"], j["seed"])))
        .otherwise(F.transform(strings, lambda s: plain(s, F.lit(False)))))
    return F.when(text.rlike("@|[0-9][^0-9\\s]*+[0-9]"), F.concat(seeds, others)).otherwise(_no_spans(f"{STRING[:-1]},seed:boolean>"))


def _frequent(edges: DataFrame, key: str) -> DataFrame:
    """The frequent values of a key: by their definition at most 2 * SHARE."""
    n_edges, n_places = edges.agg(F.count("*"), F.sum("n")).first()
    often = (F.count("*") * SHARE > n_edges) | (F.sum("n") * SHARE > n_places)
    return stored(edges.groupBy(key).agg(often.alias("often")).where("often").select(key, F.lit(PARTS).alias("parts")), f"frequent_{key}")


def _spread_join(rows: DataFrame, scores: DataFrame, key: str, frequent: DataFrame, by: str) -> DataFrame:
    """Joins rows with a table that has each key once.

    Rows of a frequent key are dealt to several tasks by the column ``by``, and each of
    those tasks gets a copy of the key's score.
    """
    parts = F.coalesce("parts", F.lit(1)).cast("long")

    def dealt(table: DataFrame, part: Column) -> DataFrame:
        return table.join(F.broadcast(frequent), key, "left").select(*table.columns, part.alias("part"))

    copies = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return dealt(rows, F.pmod(F.xxhash64(by), parts)).join(dealt(scores, copies), [key, "part"]).drop("part")


def trusted_words(edges: DataFrame, frequent: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Scores the graph of words and strings and returns the trusted words.

    An edge is a word, a value that follows it, how often (n) and whether it is a seed;
    ``frequent`` lists the frequent words.
    """
    values = edges.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    often = _frequent(edges, "value")
    for _ in range(rounds):
        words = (_spread_join(edges, values, "value", often, by="word").groupBy("word").agg(
            (F.sum(F.col("n") * F.col("score")) / (F.sum("n") + 1)).alias("trust"),
            F.count_if("seed").alias("seeds")))
        values = (_spread_join(edges, words, "word", frequent, by="value").groupBy("value").agg(
            F.greatest(F.max("seed").cast("double"), F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("score")))
    return words.where((F.col("trust") >= TRUST) & (F.col("seeds") >= LEAST_SEEDS)).select("word")


def find_personal(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Finds personal data in the texts of all documents.

    Returns the named columns, packed as the struct ``row``, with two arrays of
    (start, rank, stop, kind): ``base`` has the fixed kinds, ``spans`` also what
    context finds (kind "id"). Places count characters from 0, stop excluded. Null
    and empty texts have no spans. Repeated rows each get their own result.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = documents.select(F.struct(*columns).alias("row"), text.alias("text")).withColumn("known", pattern_spans(F.col("text")))
    base = F.transform("known", lambda k: F.struct(*(k[c].alias(c) for c in ("start", "rank", "stop", "kind"))))
    scanned = stored(
        scanned.select("row", base.alias("base"), context_strings(F.col("text"), F.col("known")).alias("strings"))
        .withColumn("number", F.monotonically_increasing_id()), "scanned")
    strings = scanned.select("number", F.inline("strings"))
    edges = stored(strings.groupBy("word", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed")), "edges")
    frequent = _frequent(edges, "word")
    more = (_spread_join(strings.where("not seed"), trusted_words(edges, frequent), "word", frequent, by="number")
            .groupBy("number").agg(F.collect_list(F.struct(
                "start", F.lit(len(KINDS)).alias("rank"), "stop", F.lit("id").alias("kind"))).alias("more")))
    return scanned.join(more, "number", "left").select(
        "row", "base", F.sort_array(F.concat("base", F.coalesce("more", _no_spans()))).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal(read_table(spark, data_dir, "documents"), ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    def mark(start: Column, stop: Column, name: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"), name.alias("mark"))

    marks = F.concat(F.transform(spans, lambda s: mark(s["start"], s["stop"], F.concat(F.lit("<"), s["kind"], F.lit(">")))),
                     F.array(mark(F.length(text), F.length(text), F.lit(""))))
    pieces = F.filter(
        running(marks, F.lit(0), lambda at, m: F.greatest(at, m["stop"]), lambda at, m: F.struct(
            at.alias("start"), m["start"].alias("stop"), m["mark"].alias("mark")), "struct<start:int,stop:int,mark:string>"),
        lambda p: p["start"] <= p["stop"])

    def joined(block: Column) -> Column:
        """Cut from a block's own part of the text: finding a place takes longer the further in it lies."""
        first = F.get(block, F.lit(0))["start"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["stop"] - first)
        return let(part, lambda part: F.array_join(F.transform(block, lambda p: F.concat(
            F.substring(part, p["start"] - first + 1, p["stop"] - p["start"]), p["mark"])), ""))

    return F.array_join(F.transform(blocks(pieces), joined), "")


def without_personal_data(documents: DataFrame) -> DataFrame:
    """All documents with their columns; personal data in the texts is replaced by its kind.

    Null and empty texts stay as they are, repeated rows each stay, and no documents give
    no rows. Texts may be of any length.
    """
    found = find_personal(documents, documents.columns)
    text = F.when(F.size("spans") > 0, redacted(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
