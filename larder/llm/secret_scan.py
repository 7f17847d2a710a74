"""Finding credentials in whole texts.

Three patterns find what looks like a secret by its form: an assignment to a
telling name, an access key id, and a long hexadecimal string.  Other long
strings of letters and digits are put to a battery of randomness tests, for
keys are drawn at random and identifiers are not.  Each string's encoding is
inferred from its characters.  Under that alphabet it has to pass a
chi-squared test of even use, a runs test and a test of serial correlation.
Paths and addresses are tested as a whole and each long part between slashes by
itself, for ordinary words before a key would hide it; both may be found.

A string is dismissed as ordinary only where the tests contradict randomness.
Over all strings of a text, the expected share of wrong dismissals is held at
``DISMISSAL_RATE`` by a stepwise rule in which longer strings, on which the
tests are surer, get more of the error allowance.

NULL and empty texts have no spans.  Positions count code points from 0, ends
are exclusive.  Texts of any length are scanned whole, in time about linear in
their length and matches.  An empty table gives an empty one.  Repeated rows are scanned alike, and columns of the input named
like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.text import bind, chunks, running
from larder.sources.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
PATH_PART = r"(?<=/)[A-Za-z0-9+_-]{20,}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+_-]{20,}+(?=/)"
KINDS = ("assign", "access", "hex", "random")

DIGITS, SMALL, CAPITAL = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings by the characters they allow, the narrowest first.
ENCODINGS = ((r"^[0-9a-f]+$", DIGITS + SMALL[:6]), (r"^[0-9A-F]+$", DIGITS + CAPITAL[:6]),
             (r"^[A-Z2-7]+$", CAPITAL + "234567"), (r"^[0-9a-z]+$", DIGITS + SMALL),
             (r"^[0-9A-Z]+$", DIGITS + CAPITAL), (r"^[0-9A-Za-z]+$", DIGITS + CAPITAL + SMALL))
WIDEST = DIGITS + CAPITAL + SMALL + "+/-_"
DISMISSAL_RATE = 0.01
REDACTED = "[secret]"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, each with ``start``, ``end`` and ``found``."""
    def placed(pieces: Column) -> Column:
        ends = running(F.transform(pieces, lambda p: p["length"]), lambda a, b: a + b)
        return F.zip_with(pieces, ends, lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found")))

    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, found: F.struct((F.length(gap) + F.length(found)).alias("length"), found.alias("found")))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(text.rlike(pattern), bind(F.filter(pieces, lambda p: p["found"].isNotNull()), placed)).otherwise(nothing)


def upper_tail(z: Column) -> Column:
    """The normal distribution's mass above ``z``, to about three digits."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), 1.5976 * z + 0.07056 * F.pow(z, F.lit(3.0))))))


def randomness(string: Column) -> Column:
    """The smallest tail probability of the three tests, corrected for taking the smallest."""
    alphabet = F.when(string.rlike(ENCODINGS[0][0]), ENCODINGS[0][1])
    for form, letters in ENCODINGS[1:]:
        alphabet = alphabet.when(string.rlike(form), letters)
    alphabet = alphabet.otherwise(WIDEST)

    def tests(case: Column) -> Column:
        codes, letters = case["codes"], case["letters"].cast("double")
        length = F.size(codes).cast("double")
        squares = F.aggregate(F.sequence(F.lit(1), case["letters"]), F.lit(0.0), lambda total, letter: total + F.pow(
            F.size(F.filter(codes, lambda code: code == letter)).cast("double"), F.lit(2.0)))
        chi = letters / length * squares - length
        even = upper_tail((chi - (letters - 1)) / F.sqrt(2 * (letters - 1) * (length - 1) / length))

        high = F.size(F.filter(codes, lambda code: 2 * code > case["letters"])).cast("double")
        pairs = 2 * high * (length - high)
        changes = F.size(F.filter(codes, lambda code, i: (i > 0) & (
            (2 * code > case["letters"]) != (2 * F.get(codes, i - 1) > case["letters"])))).cast("double")
        spread = F.sqrt(F.greatest(F.lit(1e-9), pairs * (pairs - length) / (length * length * (length - 1))))
        runs = 2 * upper_tail(F.abs((changes - pairs / length) / spread))

        middle, variance = (letters + 1) / 2, (letters * letters - 1) / 12
        products = F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0), lambda total, i: total + (
            F.get(codes, i) - middle) * (F.get(codes, i - 1) - middle))
        serial = 2 * upper_tail(F.abs(products / (variance * F.sqrt(length - 1))))
        return F.least(F.lit(1.0), 3 * F.least(even, runs, serial))

    def coded(letters: Column) -> Column:
        codes = F.transform(F.split(string, ""), lambda c: F.position(c, letters))
        return bind(F.struct(codes.alias("codes"), F.length(letters).alias("letters")), tests)

    return bind(alphabet, coded)


def outside(found: Column, known: Column) -> Column:
    """The spans of ``found`` that share no character with the ``known`` ones, which are ordered by their starts."""
    def kept(case: Column) -> Column:
        def clear(m: Column) -> Column:
            # Halving finds how many known spans start before this one ends.
            def halve(range_: Column, _: Column) -> Column:
                middle = F.shiftright(range_["low"] + range_["high"], 1)
                before = F.get(case["starts"], middle) < m["end"]
                return (F.when(range_["low"] >= range_["high"], range_)
                        .when(before, F.struct((middle + 1).alias("low"), range_["high"].alias("high")))
                        .otherwise(F.struct(range_["low"].alias("low"), middle.alias("high"))))

            steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(case["starts"]) + 1)).cast("int"))
            number = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(case["starts"]).alias("high")), halve)["low"]
            return (number == 0) | (F.get(case["ends"], number - 1) <= m["start"])

        return F.filter(found, clear)

    starts, ends = (F.transform(known, lambda k: k[name]) for name in ("start", "end"))
    case = F.struct(starts.alias("starts"), running(ends, F.greatest).alias("ends"))
    return F.when((F.size(known) == 0) | (F.size(found) == 0), found).otherwise(bind(case, kept))


def random_strings(text: Column, known: Column) -> Column:
    """Long strings and parts of paths outside the ``known`` spans that the tests do not dismiss."""
    lettered = F.filter(F.concat(matches(text, LONG_STRING), matches(text, PATH_PART)),
                        lambda m: m["found"].rlike("[A-Za-z]"))
    eligible = bind(lettered, lambda found: outside(found, known))

    def judged(found: Column) -> Column:
        mean = F.aggregate(found, F.lit(0.0), lambda total, m: total + F.length(m["found"])) / F.size(found)
        weighed = F.transform(found, lambda m: F.struct(
            (randomness(m["found"]) * mean / F.length(m["found"])).alias("p"), m.alias("m")))

        def undismissed(cases: Column) -> Column:
            ordered = F.sort_array(F.transform(cases, lambda c: c["p"]))
            limit = bind(ordered, lambda ps: F.array_max(F.transform(ps, lambda p, i: F.when(
                p <= DISMISSAL_RATE * (i + 1) / F.size(ps), p))))
            return bind(F.coalesce(limit, F.lit(-1.0)), lambda most: F.transform(
                F.filter(cases, lambda c: c["p"] > most), lambda c: c["m"]))

        return bind(weighed, undismissed)

    return bind(eligible, lambda found: F.when(F.size(found) > 0, judged(found)).otherwise(found))


def labelled(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end`` in order, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` (found by form) and ``all_spans``, arrays of ``start``, ``kind`` and ``end``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    value = lambda m: F.regexp_extract(m["found"], ASSIGNMENT, 2)
    by_form = F.concat(labelled(F.filter(matches(whole, ASSIGNMENT), lambda m: F.length(value(m)) >= 6), 0),
                       labelled(matches(whole, ACCESS_KEY), 1), labelled(matches(whole, HEXADECIMAL), 2))
    based = docs.withColumn("base_spans", F.sort_array(by_form))
    drawn = labelled(random_strings(whole, F.col("base_spans")), 3)
    return based.withColumn("all_spans", F.sort_array(F.concat("base_spans", drawn)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``REDACTED``."""
    whole = F.col("_doc")[text]

    def kept(ends: Column) -> Column:
        """What lies between the spans, in order; ``ends`` is how far the spans reach so far."""
        pieces = F.transform(F.col("all_spans"), lambda s, i: F.struct(
            F.when(i == 0, 0).otherwise(F.get(ends, i - 1)).alias("start"), s["start"].alias("end")))
        last = F.struct(F.element_at(ends, -1).alias("start"), F.length(whole).alias("end"))
        return F.concat(F.filter(pieces, lambda p: p["start"] <= p["end"]), F.array(last))

    def cut(pieces: Column) -> Column:
        """The pieces' texts, taken from the part of the text that holds them all."""
        first = pieces[0]["start"]
        part = F.substring(whole, first + 1, F.element_at(pieces, -1)["end"] - first)
        return bind(part, lambda own: F.transform(pieces, lambda p: F.substring(own, p["start"] - first + 1, p["end"] - p["start"])))

    reached = running(F.transform("all_spans", lambda s: s["end"]), F.greatest)
    texts = bind(bind(reached, kept), lambda pieces: F.flatten(F.transform(chunks(pieces), cut)))
    rest = F.array_join(texts, REDACTED)
    clean = F.when(F.size("all_spans") == 0, whole).otherwise(rest)
    scanned = scan_secrets(docs.select(F.struct("*").alias("_doc"), F.col(text).alias("text")), "text")
    return scanned.select(*[clean.alias(c) if c == text else F.col("_doc")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by form, a digest of those spans, and all spans."""
    scanned = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{name}")
              for number, name in enumerate(KINDS[:3])]
    return scanned.select("doc_id", *counts,
                          F.sha2(joined(F.col("base_spans")), 256).alias("base_sha256"),
                          joined(F.col("all_spans")).alias("spans"))
