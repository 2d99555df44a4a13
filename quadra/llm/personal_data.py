"""Personal data in text: pattern matches, and more spans learned from weak labels.

Base kinds (email, IP address, card and phone number) come from patterns and their
checks alone. Secrets, names, street addresses and phone numbers without a country code
have no such pattern. Tokens with digits, announced values, capitalised words beside
known names, street words beside house numbers and grouped digits are candidates, and
four labelers vote on each, for it, against it, or not at all: its shape, a gazetteer,
the text in front of it and the mix of its parts. Each looks at evidence of its own.
Expectation-maximisation estimates for each kind how reliable its labelers are from their
agreement alone, without any labelled row, and the resulting probabilities train a final
classifier over the votes and further features.

Everything runs on built-in column functions. The corpus is summed up in a table of
distinct vote and feature combinations, whose size doesn't depend on the data.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.spans import cut_at_matches, let, matches

# Patterns match as their plain forms do; look-behinds and possessive repeats only
# keep long runs of one character class from being scanned again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Words in front of an identifier or credential, and words in front of ordinary numbers.
ANNOUNCING = ("account", "apikey", "api_key", "auth", "bearer", "credential", "iban", "key", "login", "passphrase", "passport", "passwd", "password",
              "phone", "pin", "pwd", "secret", "secret_key", "secretkey", "ssn", "tel", "token", "user")
ORDINARY = ("chapter", "figure", "line", "no", "page", "part", "section", "table", "version", "volume", "year")

# Common given names and titles; the capitalised words after them belong to a person's name.
GIVEN_NAMES = ("Ahmed", "Alexander", "Ana", "Andrea", "Anna", "Antonio", "Carlos", "Charles", "Christopher", "Daniel", "David", "Elena", "Elizabeth", "Emily",
               "Emma", "Fatima", "Francisco", "Hans", "James", "Jean", "Jennifer", "Jessica", "John", "Jose", "José", "Joseph", "João", "Juan", "Karen", "Laura",
               "Linda", "Luis", "Marco", "Maria", "María", "Marie", "Mark", "Mary", "Matthew", "Michael", "Mohammed", "Olivia", "Patricia", "Paul", "Paulo",
               "Pedro", "Peter", "Pierre", "Richard", "Robert", "Sarah", "Sophie", "Stephen", "Susan", "Thomas", "Wei", "William")
TITLES = ("Dr", "Frau", "Herr", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")
_NAME_WORD = r"\p{Lu}[\p{L}'-]+"
# Words that end the names of places, institutions and days called after a person.
PLACES = ("Airport", "Avenue", "Award", "Bay", "Boulevard", "Bridge", "Cathedral", "Church", "City", "College", "County", "Court", "Creek", "Day", "Drive",
          "Foundation", "Hall", "Hospital", "House", "Institute", "Island", "Lake", "Lane", "Library", "Museum", "Park", "Prize", "River", "Road", "School",
          "Square", "Stadium", "Station", "Street", "Theatre", "Tower", "University", "Valley")
# Words in front of a person, of something that only bears a person's name, of a street address and of a phone number.
BEFORE_PEOPLE = ("author", "by", "contact", "customer", "dear", "employee", "from", "hello", "hi", "name", "patient", "regards", "signed", "sincerely", "with")
BEFORE_NAMESAKES = ("fort", "lake", "mount", "port", "saint", "san", "santa", "st", "the")
BEFORE_ADDRESSES = ("address", "at", "deliver", "home", "live", "lives", "located", "moved", "near", "office", "resides", "ship", "to")
BEFORE_NUMBERS = ("call", "cell", "contact", "fax", "mobile", "number", "phone", "ring", "tel", "telephone", "text")

# Candidates that their own form suggests: names, three notations of addresses, account numbers in groups, phone numbers.
_FORMS = (
    rf"(?:(?:{'|'.join(TITLES)})\b\.?|(?:{'|'.join(GIVEN_NAMES)})\b)(?:\x20{_NAME_WORD}){{1,3}}",
    rf"[0-9]{{1,5}}\x20(?:{_NAME_WORD}\x20){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Square)\b",
    r"\p{Lu}\p{L}*(?:straße|strasse|weg|platz)\x20[0-9]{1,4}[a-z]?\b",
    r"(?:Rua|Avenida|Calle|Rue|Via)(?:\x20[\p{L}'-]+){1,5},?\x20[0-9]{1,5}\b",
    r"[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    r"(?:\([0-9]{2,4}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3,5}[\x20.-][0-9]{4}(?![A-Za-z0-9_-]|[\x20.][0-9])",
)
_FORM = rf"(?:{'|'.join(_FORMS)})"
_NAME, _ADDRESS, _ACCOUNT, _LOCAL_PHONE = _FORMS[0], "|".join(_FORMS[1:4]), _FORMS[4], _FORMS[5]
_SECRET_WORDS = "api_?key|credential|passphrase|passwd|password|pwd|secret|secret_?key|token"
_CANDIDATE = "|".join((
    rf"(?<![\p{{L}}0-9_+-])(?<![0-9][\x20.])(?=[\p{{Lu}}0-9(]){_FORM}",
    rf"(?<=[=:\x20\"'])(?<=[=:]\x20?[\"']?)(?<=(?i:{_SECRET_WORDS})[\"']?\x20?[=:]\x20?[\"']?)[^\s\"'<>,;()]{{6,}}+",
    r"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z0-9_-]++[+/])(?=[A-Za-z_+/-]*+[0-9])(?=[a-z0-9_+/-]*+[A-Z])[A-Za-z0-9_+/-]{20,}+={0,2}",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+",
))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _sound(kind: str, found: Column) -> Column:
    """The check a match of each base kind must pass."""
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")
    if kind == "card":
        return let(_digits(found), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _vote(for_it: Column, against: Column) -> Column:
    return F.when(for_it, "+").when(against, "-").otherwise("0")


def _secret_votes(found: Column, before: Column, word: Column) -> tuple[Column, ...]:
    size, share = F.length(found), F.length(_digits(found)) / F.length(found)
    return (
        _vote(found.rlike(r"^(?:[0-9a-f]{20,}|[0-9A-F]{20,}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|(?:AKIA|ASIA)[0-9A-Z]{16})$")
              | found.rlike(f"^{_ACCOUNT}$") | found.rlike(r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9_+/=-]{16,}$"),
              found.rlike(r"^[0-9]{1,8}$|^[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?$")),
        _vote(word.isin(*ANNOUNCING), word.isin(*ORDINARY)),
        _vote(before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[@./]$")),
        _vote((size >= 16) & share.between(0.1, 0.9), (size < 10) & (share > 0)),
    )


def _name_votes(found: Column, before: Column, word: Column) -> tuple[Column, ...]:
    given = found.rlike(rf"\b(?:{'|'.join(GIVEN_NAMES)})\b")
    title = found.rlike(rf"^(?:{'|'.join(TITLES)})\b")
    count = F.size(F.split(found, " ")) - title.cast("int")
    return (
        _vote(count.between(2, 3), count > 3),
        _vote(given & ~found.rlike(rf"\b(?:{'|'.join(PLACES)})$"), found.rlike(rf"\b(?:{'|'.join(PLACES)})$")),
        _vote(word.isin(*BEFORE_PEOPLE), word.isin(*BEFORE_NAMESAKES)),
        _vote(title & given, F.lit(False)),
    )


def _address_votes(found: Column, before: Column, word: Column) -> tuple[Column, ...]:
    number = F.regexp_extract(found, "([0-9]+)", 1)
    return (
        _vote(number.rlike("^[1-9][0-9]{0,3}$"), number.startswith("0")),
        _vote(word.isin(*BEFORE_ADDRESSES), word.isin(*ORDINARY)),
        _vote(before.rlike(r"[:,;\n]\s*$"), before.rlike(r"[0-9$€£#.]\x20?$")),
        _vote(F.size(F.split(found, " ")) <= 5, number.rlike("^(?:19|20)[0-9]{2}$")),
    )


def _local_phone_votes(found: Column, before: Column, word: Column) -> tuple[Column, ...]:
    return (
        _vote(found.rlike(r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$"), F.length(_digits(found)) > 11),
        _vote(word.isin(*BEFORE_NUMBERS), word.isin(*ORDINARY)),
        _vote(before.rlike(r":\s*$"), before.rlike(r"[0-9$€£#/=.]\x20?$")),
        _vote(found.rlike("[(-]"), ~found.rlike("[(.-]")),
    )


# The labelers of each learned kind; a candidate that has no other kind's form may be a secret.
LEARNED = {"secret": _secret_votes, "name": _name_votes, "address": _address_votes, "local_phone": _local_phone_votes}


def _kind(found: Column) -> Column:
    """Which of the learned kinds a candidate may be."""
    return (F.when(found.rlike(f"^(?:{_NAME})$"), "name").when(found.rlike(f"^(?:{_ADDRESS})$"), "address")
            .when(found.rlike(f"^(?:{_LOCAL_PHONE})$"), "local_phone").otherwise("secret"))


def _code(kind: Column, found: Column, before: Column) -> Column:
    """Four votes and three features of a candidate, one character each."""
    word = F.lower(F.regexp_extract(before, r"([A-Za-z_]+)[^A-Za-z0-9_]{0,4}$", 1))
    size = F.length(found)
    share = F.length(_digits(found)) / size
    votes = F.lit(None).cast("string")
    for own, labelers in LEARNED.items():
        votes = F.when(kind == own, F.concat(*labelers(found, before, word))).otherwise(votes)
    length = F.when(size < 8, "a").when(size < 12, "b").when(size < 20, "c").when(size < 32, "d").otherwise("e")
    digits = F.when(share < 0.2, "a").when(share < 0.5, "b").when(share < 0.8, "c").otherwise("d")
    quoted = F.when(before.rlike("[\"']$"), "q").otherwise("n")
    return F.concat(votes, length, digits, quoted)


VOTES = 4


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds of a candidate: ``bias`` plus a weight for the character at each place of its code."""

    bias: float
    weights: tuple[dict[str, float], ...]

    def accepts(self, code: Column) -> Column:
        terms = []
        for place, weights in enumerate(self.weights, start=1):
            own = F.lit(0.0)
            for value, weight in weights.items():
                own = F.when(F.substring(code, place, 1) == value, F.lit(weight)).otherwise(own)
            terms.append(own)
        return functools.reduce(operator.add, terms, F.lit(self.bias)) >= 0


@dataclass(frozen=True)
class SpanModel:
    """A classifier for each learned kind."""

    classifiers: dict[str, SpanClassifier]

    def decide(self, found: Column, before: Column) -> Column:
        """The kind of a candidate, null if it isn't personal."""

        def accepted(kind: Column) -> Column:
            def by_code(code: Column) -> Column:
                decided = F.lit(None).cast("string")
                for own, classifier in self.classifiers.items():
                    decided = F.when((kind == own) & classifier.accepts(code), F.lit(own)).otherwise(decided)
                return decided

            return let(_code(kind, found, before), by_code)

        return let(_kind(found), accepted)


def _log_odds(counts: dict[str, float], probability: dict[str, float], places: range) -> SpanClassifier:
    """Smoothed naive Bayes over the characters at ``places``, each candidate counting for both classes."""
    yes = sum(n * probability[c] for c, n in counts.items())
    total = sum(counts.values())
    weights = []
    for place in places:
        values = sorted({c[place] for c in counts})
        seen = {v: [1.0, 1.0] for v in values}
        for c, n in counts.items():
            seen[c[place]][0] += n * probability[c]
            seen[c[place]][1] += n * (1 - probability[c])
        weights.append({v: math.log(a / (yes + len(values))) - math.log(b / (total - yes + len(values))) for v, (a, b) in seen.items()})
    return SpanClassifier(math.log((yes + 1) / (total - yes + 1)), tuple(weights))


def _probabilities(model: SpanClassifier, codes: dict[str, float]) -> dict[str, float]:
    odds = {c: model.bias + sum(w.get(c[k], 0.0) for k, w in enumerate(model.weights)) for c in codes}
    return {c: 1 / (1 + math.exp(-max(-50.0, min(50.0, o)))) for c, o in odds.items()}


def learn(counts: dict[str, int], rounds: int = 50) -> SpanClassifier:
    """Estimate the labelers' reliabilities from code counts, then train the classifier.

    Expectation-maximisation starts from the majority of votes. No candidates, or
    none with a majority for it, give a classifier that accepts nothing.
    """
    majority = {c: c[:VOTES].count("+") - c[:VOTES].count("-") for c in counts}
    if not any(m > 0 for m in majority.values()):
        return SpanClassifier(-1.0, ())
    probability = {c: 0.95 if m > 0 else 0.5 if m == 0 and "+" in c[:VOTES] else 0.05 for c, m in majority.items()}
    for _ in range(rounds):
        probability = _probabilities(_log_odds(counts, probability, range(VOTES)), counts)
    return _log_odds(counts, probability, range(VOTES + 3))


def train(documents: DataFrame) -> SpanModel:
    """Learn from all candidates in ``documents(text)``; at most 3,240 distinct codes of each kind reach the driver."""
    found = matches(F.coalesce("text", F.lit("")), _CANDIDATE)

    def coded(s: Column) -> Column:
        return let(_kind(s["found"]), lambda kind: F.struct(kind.alias("kind"), _code(kind, s["found"], s["before"]).alias("code")))

    codes = documents.select(F.explode(F.transform(found, coded)).alias("c")).groupBy("c.kind", "c.code").count().collect()
    return SpanModel({kind: learn({r["code"]: r["count"] for r in codes if r["kind"] == kind}) for kind in LEARNED})


def _outside(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def find_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id`` and a column of spans for each kind, a row for each document.

    Spans are ``array<struct<start, end>>``, ordered by start; a null text is an empty one.
    Learned spans that touch a base span are left out.
    """
    text = F.coalesce("text", F.lit(""))

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    def base(kind: str) -> Column:
        return places(F.filter(matches(text, PATTERNS[kind]), lambda s: _sound(kind, s["found"]))).alias(kind)

    decided = F.transform(matches(text, _CANDIDATE), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), model.decide(s["found"], s["before"]).alias("kind")))
    spans = documents.select("doc_id", *map(base, PATTERNS), F.filter(decided, lambda s: s["kind"].isNotNull()).alias("learned"))
    free = spans.withColumn("learned", F.when(F.size("learned") == 0, F.col("learned")).otherwise(_outside(F.col("learned"), F.concat(*PATTERNS))))
    return free.select("doc_id", *PATTERNS, *(places(F.filter("learned", lambda s: s["kind"] == kind)).alias(kind) for kind in LEARNED))


def redact(text: Column, model: SpanModel) -> Column:
    """``text`` with every span replaced by its kind in capitals, as in ``<EMAIL>``; null stays null.

    Phone numbers go before cards and addresses, whose characters they may contain. In a
    text with spans, the control character U+0001 becomes U+0002.
    """

    def replaced(pattern: str, decide: Callable[[Column, Column], Column], text: Column) -> Column:
        def joined(parts: Column) -> Column:
            def part(p: Column, i: Column) -> Column:
                kind = decide(p, F.substring(F.get(parts, i - 1), -40, 40))
                return F.when(i % 2 == 1, F.coalesce(F.concat(F.lit("<"), F.upper(kind), F.lit(">")), p)).otherwise(p)

            return F.when(F.size(parts) > 1, F.array_join(F.transform(parts, part), "")).otherwise(text)

        return let(cut_at_matches(text, pattern), joined)

    def base(kind: str) -> Callable[[Column, Column], Column]:
        return lambda found, before: F.when(_sound(kind, found), F.lit(kind))

    for kind in ("email", "phone", "card", "ip"):
        text = let(text, functools.partial(replaced, PATTERNS[kind], base(kind)))
    return let(text, functools.partial(replaced, _CANDIDATE, model.decide))
