"""Personal data and secrets in texts, found by weak supervision.

E-mail and IP addresses, card and phone numbers have patterns of their own and are
always reported. Other long numbers and keys are only candidates. Several labelers
vote on each: patterns, a gazetteer of words that announce such data, and the
characters around. None is reliable, and nobody has marked the truth, so
expectation-maximisation estimates from their agreement how often each is right.
The resulting probabilities train a span classifier on the votes and the shape of the
candidates, which decides for each combination of them.

Votes and shapes have at most some thousand combinations; only their counts leave Spark.
Offsets count characters, ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.llm.store import let
from ordercash.sources.working import materialise

# The guards before the first two keep a search from starting again inside a run that has failed.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = ("email", "ip", "card", "phone")

KEY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
NUMBER = r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){8,}+"
#: Words that announce personal data or secrets in the characters before it.
GAZETTEER = (
    "account", "api", "bearer", "card", "compte", "contact", "customer", "iban", "id", "key", "konto", "mobile",
    "number", "numéro", "nummer", "número", "pass", "password", "phone", "pin", "private", "secret", "ssn", "tel", "token",
)
CONTEXT = 24
VOTES = ("shape", "gazetteer", "marks", "alone")
ROUNDS = 30


def find(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``: ``start``, ``end``, ``value`` and the text ``before`` each since the last."""

    def place(found: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            gap, value = F.get(found["gaps"], i), F.get(found["values"], i)
            start = acc["at"] + F.length(gap)
            end = start + F.length(value)
            span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
        places = F.when(F.size(found["values"]) > 0, F.sequence(F.lit(0), F.size(found["values"]) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(places, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])

    matches = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return let(matches, place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of ``number`` (digits only) is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> Column:
    """The certain spans, by kind and start."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    card = lambda s: let(digits(s["value"]), lambda d: F.length(d).between(16, 19) & luhn(d))
    kinds = {
        "email": F.when(text.contains("@"), find(text, EMAIL)),
        "ip": F.when(text.rlike(r"\.[0-9]"), F.filter(find(text, IP), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"))),
        "card": F.when(text.rlike("[0-9]"), F.filter(find(text, CARD), card)),
        "phone": F.when(text.contains("+"), F.filter(find(text, PHONE), lambda s: F.length(digits(s["value"])).between(8, 15))),
    }
    return _named(kinds)


def _named(kinds: dict[str, Column]) -> Column:
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def named(kind: str, spans: Column) -> Column:
        fields = ("start", "end", "value", "before")
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), *(s[c].alias(c) for c in fields)))

    return F.concat(*(F.coalesce(named(kind, spans), none) for kind, spans in kinds.items()))


def candidates(text: Column, certain: Column) -> Column:
    """Possible further spans that touch no certain one, with the labelers' votes and their shape."""
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    found = _named(
        {
            "secret": F.when(text.rlike("[0-9]"), F.filter(find(text, KEY), mixed)),
            "number": F.when(text.rlike("[0-9]"), find(text, NUMBER)),
        }
    )
    apart = lambda s: ~F.exists(certain, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))

    def judged(s: Column) -> Column:
        value, before = s["value"], F.lower(s["before"])
        n = F.length(value)
        share = F.length(digits(value)) / n
        votes = {
            "shape": value.rlike(r"^(?:[0-9a-fA-F]{32,}|[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|(?=(?:[^0-9]*+[0-9]){3})[A-Za-z0-9+/_=-]{20,})$"),
            "gazetteer": before.rlike(r"(?<!\p{L})(?:" + "|".join(GAZETTEER) + r")(?!\p{L})"),
            "marks": before.rlike(r"[=:#\"'(]\s*$"),
            "alone": before.rlike(r"(?:^|[\s\"'=:(])$"),
        }
        groups = F.transform(F.slice(F.split(value, "[^0-9]+"), 1, 3), lambda g: F.least(F.length(g), F.lit(5)).cast("string"))
        letters = F.concat(*(value.rlike(x).cast("int").cast("string") for x in ("[a-z]", "[A-Z]", "[+/_=-]")))
        layout = F.when(s["kind"] == "number", F.array_join(groups, "-")).otherwise(letters)
        shape = F.concat_ws("/", s["kind"], F.least(n, F.lit(48)).cast("string"), F.floor(share * 4).cast("string"), layout)
        vote = F.concat(*(votes[v].cast("int").cast("string") for v in VOTES))
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), vote.alias("votes"), shape.alias("shape"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,votes:string,shape:string>>")
    return F.coalesce(F.transform(F.filter(found, apart), judged), none)


def estimate(counts: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """The probability that a candidate is real for each combination of votes, by expectation-maximisation.

    ``right`` and ``wrong`` are how often each labeler votes for real and for other candidates.
    """
    labelers = range(len(VOTES))
    right, wrong, prior = [0.8] * len(VOTES), [0.2] * len(VOTES), 0.5
    real: dict[str, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = prior, 1 - prior
            for k in labelers:
                yes *= right[k] if votes[k] == "1" else 1 - right[k]
                no *= wrong[k] if votes[k] == "1" else 1 - wrong[k]
            real[votes] = yes / (yes + no)
        total = sum(counts.values())
        weight = sum(n * real[v] for v, n in counts.items())
        prior = (weight + 1) / (total + 2)
        for k in labelers:
            voted = [(n, real[v]) for v, n in counts.items() if v[k] == "1"]
            right[k] = (sum(n * p for n, p in voted) + 4) / (weight + 5)
            wrong[k] = (sum(n * (1 - p) for n, p in voted) + 1) / (total - weight + 5)
    return real


def train(shapes: Sequence[tuple[str, str, int]], real: dict[str, float]) -> dict[str, float]:
    """The classifier: log-odds of each vote and part of a shape, from (votes, shape, count) and the votes' probabilities."""
    yes, no = {"": 1.0}, {"": 1.0}
    for votes, shape, n in shapes:
        for part in ("", *_votes(votes), *_parts(shape)):
            yes[part] = yes.get(part, 0.5) + n * real[votes]
            no[part] = no.get(part, 0.5) + n * (1 - real[votes])
    base = math.log(yes[""] / no[""])
    return {part: base if not part else math.log(yes[part] / no[part]) - base for part in yes}


def is_real(votes: str, shape: str, weights: dict[str, float]) -> bool:
    """The decision for a combination. The parts of a shape depend on each other, so together they count once."""
    parts = _parts(shape)
    return weights[""] + sum(weights[v] for v in _votes(votes)) + sum(weights[p] for p in parts) / len(parts) > 0


def _votes(votes: str) -> list[str]:
    return [f"{name}={vote}" for name, vote in zip(VOTES, votes)]


def _parts(shape: str) -> list[str]:
    kind, length, share, layout = shape.split("/")
    return [f"{kind}/{length}", f"{kind}/share{share}", f"{kind}/layout{layout}"]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (certain spans) and ``added`` (those the classifier accepts) of every document.

    Spans are structs of ``kind``, ``start`` and ``end``, by kind and start. Digits inside an added secret are no number. NULL and empty texts have none;
    repeated rows are searched one by one.
    """
    bare = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = let(base_spans(text), lambda certain: F.struct(F.transform(certain, bare).alias("base"), candidates(text, certain).alias("maybe")))
    spans = materialise(docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*"), "spans")
    voted = spans.select(F.explode("maybe").alias("m")).groupBy("m.votes", "m.shape").count().collect()
    counts: dict[str, int] = {}
    for row in voted:
        counts[row["votes"]] = counts.get(row["votes"], 0) + row["count"]
    weights = train([tuple(row) for row in voted], estimate(counts)) if counts else {"": 0.0}
    accepted = sorted(f"{row['votes']}/{row['shape']}" for row in voted if is_real(row["votes"], row["shape"], weights))
    real = lambda m: F.concat_ws("/", m["votes"], m["shape"]).isin(accepted) if accepted else F.lit(False)
    within = lambda m, secrets: (m["kind"] == "number") & F.exists(secrets, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    added = let(
        F.filter("maybe", real),
        lambda found: let(F.filter(found, lambda m: m["kind"] == "secret"), lambda secrets: F.filter(found, lambda m: ~within(m, secrets))),
    )
    return spans.select("doc_id", "base", F.transform(added, bare).alias("added"))


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of the column ``spans`` are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
