"""Personal data in texts: fixed patterns, and more spans found by weak supervision.

Email addresses, IP addresses, payment cards and phone numbers have fixed
patterns; their matches always count.  Other spans only might be private:
long codes, long numbers and values that a word like "password" announces.  A pattern labeller, two gazetteers of words
near the span, a context labeller and two labellers of its form vote on each.
Expectation-maximisation over the counts of all vote patterns in the corpus
estimates how reliable each labeller is, and the resulting probabilities
train the logistic classifier that decides on the spans.

All work on texts and spans is done by Spark's own functions.  What reaches
the driver are counts by vote pattern, at most 3 * 3 ** 6 * 4 rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.sources.tables import read_table

# A match can only begin where a run of its first characters does, or at the
# end of the last match.  Saying so, and not stepping back into runs, finds
# the same matches in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"  # shorter ones can't be cards
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

CODE = r"(?:\G|(?<![A-Za-z0-9_/+-]))[A-Za-z0-9_/+-]{20,}+"
AREA = r"\([0-9]{1,5}\)[\x20.-]?[0-9](?:[\x20.-]?[0-9]){4,}+"  # a number with its area code in brackets
NUMBER = AREA + r"|(?:\G|(?<![0-9]))[0-9](?:[\x20.-]?[0-9]){8,}+"

#: Words that announce something private, and words that announce something else.
PRIVATE_WORDS = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "bearer", "auth", "credential", "ssn", "card", "account", "iban", "passport", "phone", "tel", "mobile")
PUBLIC_WORDS = ("isbn", "issn", "doi", "commit", "sha", "md5", "version", "page", "pages", "total", "sum", "http", "https", "www", "path")

# What follows such a word and = or :, up to the closing quote if there is one.
# The first two conditions are cheap and rule out nearly all places.
_SAYS = r"[\"']?[\x20\t]{0,3}[=:][\x20\t]{0,3}[\"']?"
ANNOUNCED = (
    r"(?<=[=:\x20\t\"'])(?<=[=:][\x20\t]{0,3}[\"']?)(?<=(?i:" + "|".join(PRIVATE_WORDS) + ")" + _SAYS + ")"
    r"(?:(?<=\")[^\"\r\n]{4,}+(?=\")|(?<=')[^'\r\n]{4,}+(?=')|[^\s\"'<>,;]{3,}[^\s\"'<>,;.)])"
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "code", "number")
PRIVATE, HARMLESS, SILENT = 1, 0, 2
LABELLERS = ("pattern", "private words", "public words", "context", "variety", "wordlike")

_SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their places in code points and up to 30 characters before them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("value"), F.right(pair["gap"], F.lit(30)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(_SPAN)
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the sum of digits, every second from the right doubled, ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _base_spans(text: Column) -> Column:
    small = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return F.concat(
        _matches(text, "email", EMAIL),
        F.filter(_matches(text, "ip", IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(small))),
        F.filter(_matches(text, "card", CARD), lambda s: F.length(_digits(s["value"])).between(16, 19) & _luhn(_digits(s["value"]))),
        F.filter(_matches(text, "phone", PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15)),
    )


def _votes(span: Column) -> Column:
    """One digit for each labeller and one for the kind and length of the span."""
    value, before, code = span["value"], F.lower(span["before"]), span["kind"] == "code"
    near = lambda words: before.rlike(r"(?:^|[^a-z])(?:" + "|".join(words) + r")s?[^a-z]*$")
    digits = F.length(_digits(value))
    variety = F.size(F.array_distinct(F.split(value, "")))
    wordlike = value.rlike("[A-Za-z]{12}")
    say = lambda private, harmless=None: F.when(private, str(PRIVATE)).otherwise(F.when(harmless, str(HARMLESS)).otherwise(str(SILENT)) if harmless is not None else str(SILENT))
    size = F.length(value)
    announced = code & ~value.rlike("^[A-Za-z0-9_/+-]{20,}$")
    area = ~code & value.startswith("(")
    return F.concat(
        F.when(announced, say(value.rlike("[^A-Za-z]"), value.rlike("^[A-Z]?[a-z]+$"))).when(area, say(digits.between(7, 15))).otherwise(say(F.when(code, (digits > 5) & value.rlike("[A-Za-z]")).otherwise(digits.between(13, 19)), F.when(code, digits == 0).otherwise(digits < 9))),
        say(near(PRIVATE_WORDS)),
        say(F.lit(False), near(PUBLIC_WORDS)),
        say(before.rlike(r"[=:]\s*[\"']?$")),
        say(variety >= F.when(announced, 6).when(code, 10).otherwise(6), variety <= 3),
        say(F.lit(False), wordlike),
        F.when(announced, "2").when(code, "0").otherwise("1"),
        F.when(size < 16, "0").when(size < 24, "1").when(size < 48, "2").otherwise("3"),
    )


def _maybe_spans(text: Column, base: Column) -> Column:
    """Candidates that don't overlap a base span or each other."""
    apart = lambda spans: lambda s: ~F.exists(spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    codes = _matches(text, "code", CODE)
    numbers = F.filter(F.filter(_matches(text, "number", NUMBER), apart(base)), apart(codes))
    # the start of a longer number isn't a value of its own
    whole = lambda s: ~s["value"].rlike("^[0-9().-]+$") | apart(numbers)(s)
    announced = F.filter(F.filter(F.filter(_matches(text, "code", ANNOUNCED), apart(base)), apart(codes)), whole)
    return F.concat(F.array_sort(F.concat(F.filter(codes, apart(base)), announced)), F.filter(numbers, apart(announced)))


def _spans(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"], F.lit(""))
    found = docs.select(docs["doc_id"].alias("doc_id"), text.alias("text")).withColumn("base", _base_spans(F.col("text")))
    return found.select("doc_id", "base", _maybe_spans(F.col("text"), F.col("base")).alias("maybe"))


def reliabilities(counts: dict[str, int], rounds: int = 50) -> tuple[list[float], dict[str, float]]:
    """Expectation-maximisation: each labeller's accuracy when it votes, and each vote pattern's probability of being private."""
    width, accuracy, private, chance = len(LABELLERS), [0.8] * len(LABELLERS), 0.5, {}
    for _ in range(rounds):
        for votes in counts:
            odds = math.log(private / (1 - private))
            for vote, right in zip(votes[:width], accuracy):
                odds += {"1": 1, "0": -1, "2": 0}[vote] * math.log(right / (1 - right))
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        for j in range(width):
            heard = [(n, chance[v] if v[j] == "1" else 1 - chance[v]) for v, n in counts.items() if v[j] != "2"]
            accuracy[j] = min(0.99, max(0.55, (sum(n * agrees for n, agrees in heard) + 8) / (sum(n for n, _ in heard) + 10)))
        private = min(0.99, max(0.01, (sum(n * chance[v] for v, n in counts.items()) + 1) / (sum(counts.values()) + 2)))
    return accuracy, chance


def fit_classifier(counts: dict[str, int], chance: dict[str, float], rounds: int = 300) -> tuple[float, list[list[float]]]:
    """Logistic regression on the digits of the vote patterns, weighted by how often they occur: bias and a weight for each place and digit."""
    places = len(next(iter(counts), ""))
    bias, weights, total = 0.0, [[0.0] * 4 for _ in range(places)], max(1, sum(counts.values()))
    for _ in range(rounds):
        slope, slopes = 0.0, [[0.01 * w for w in row] for row in weights]
        for votes, n in counts.items():
            odds = bias + sum(weights[j][int(v)] for j, v in enumerate(votes))
            error = n / total * (1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))) - chance[votes])
            slope += error
            for j, v in enumerate(votes):
                slopes[j][int(v)] += error
        bias -= slope
        weights = [[w - s for w, s in zip(row, own)] for row, own in zip(weights, slopes)]
    return bias, weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``, for each row of ``docs``.

    ``base`` has the spans of the fixed patterns, ``spans`` those and the ones
    that the classifier adds: ``kind``, ``start`` and exclusive ``end`` in
    code points, and ``value``, in the order of ``KINDS`` and then of the
    text.  The classifier is fitted on the same documents.  A null text is
    empty, other columns are ignored, an empty table gives no rows.
    """
    found = _spans(docs)
    seen = found.select(F.explode("maybe").alias("s")).groupBy(_votes(F.col("s")).alias("votes")).count().collect()
    counts = {r[0]: r[1] for r in seen}
    bias, weights = fit_classifier(counts, reliabilities(counts)[1])

    def private(span: Column) -> Column:
        votes = _votes(span)
        odds = F.lit(bias)
        for j, row in enumerate(weights):
            digit = F.substring(votes, j + 1, 1).cast("int")
            odds = odds + F.get(F.array(*[F.lit(w) for w in row]), digit)
        return odds > 0

    added = F.filter("maybe", private) if weights else F.filter("maybe", lambda s: F.lit(False))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return found.select("doc_id", plain("base").alias("base"), plain(F.concat("base", added)).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
