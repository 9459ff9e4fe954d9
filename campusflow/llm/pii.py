"""Find personal data by weak supervision.

Loose patterns propose spans.  Format, gazetteer and context labelers vote on each span,
or abstain.  Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is, and a classifier trained on the resulting probabilities
decides about spans that fail the strict format rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.secrets import listed
from campusflow.llm.texts import free_name, with_text_column
from campusflow.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean>>"
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Spans that the strict rules miss: national phone numbers and spelled-out mail addresses.
NATIONAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])")
SPELLED_EMAIL = re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63})+\b")

# Words that announce each kind of personal data, in English, German, French and Spanish.
CUES = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel|write to", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|address|adresse|host|server|login|dirección", re.IGNORECASE),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|payment|zahlung|pago|paiement", re.IGNORECASE),
    "phone": re.compile(r"phone|call|tel|mobil|fax|anruf|appel|llam", re.IGNORECASE),
}
# Top-level domains of most mail hosts, and first digits of card issuers.
DOMAIN_ENDS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "ch", "at", "it", "mx", "ar"}
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "22", "35", "36", "38")
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        run = text[free:at]
        start = free + len(run.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (host := DOMAIN.match(text, at + 1)):
            found.append((start, host.end()))
            free = host.end()
        at = text.find("@", free)
    return found


def _strict(kind: str, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in span.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _known(kind: str, span: str) -> int:
    """The gazetteer's vote: 1 for, -1 against."""
    if kind == "email":
        return 1 if re.split(r"[^A-Za-z0-9]+", span.rstrip("])"))[-1].lower() in DOMAIN_ENDS else -1
    if kind == "ip":
        return -1 if span.split(".")[0].lstrip("0") in ("", "127", "255") else 1
    if kind == "card":
        return 1 if span.startswith(ISSUERS) else -1
    return 1 if span[0] in "+0(" else -1


@dataclass(frozen=True)
class Candidate:
    kind: str
    start: int
    end: int
    strict: bool  # meets the format rules, and so is reported whatever the votes
    features: tuple[int, ...]  # votes of format, gazetteer and context, then the shape of the span


def candidates(text: str) -> list[Candidate]:
    """All proposed spans, by kind and then by start."""
    proposed = [("email", *span, True) for span in _emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        proposed += [(kind, m.start(), m.end(), True) for m in pattern.finditer(text)]
    taken = {(kind, start) for kind, start, _, _ in proposed}
    for kind, pattern in (("email", SPELLED_EMAIL), ("phone", NATIONAL_PHONE)):
        proposed += [(kind, m.start(), m.end(), False) for m in pattern.finditer(text) if (kind, m.start()) not in taken]
    found = []
    for kind, start, end, exact in proposed:
        span = text[start:end]
        strict = exact and _strict(kind, span)
        joined = start > 0 and text[start - 1].isalnum() or text[end : end + 1].isalnum()
        if not strict and (joined or kind == "card" and end - start < 13):
            continue  # part of a longer code, or an ordinary number
        cue = int(bool(CUES[kind].search(text, max(0, start - CONTEXT_CHARS), start)))
        groups = min(4, len(re.findall("[0-9]+", span)))
        shape = (min(3, (end - start) // 8), groups, int(joined))
        found.append(Candidate(kind, start, end, strict, (1 if strict else -1, _known(kind, span), cue, *shape)))
    return sorted(found, key=lambda c: (KINDS.index(c.kind), c.start))


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row of ``votes`` (1, 0 for abstaining, -1) is a true span.

    Labelers are taken to be independent given the truth.  Each round estimates how often
    a labeler votes each way for true and for false spans, then the truth from that.
    """
    truth = np.clip(0.5 + 0.3 * votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((truth @ counts + 1) / ((1 - truth) @ counts + 1)) * np.ones(len(votes))
        for column in votes.T:
            for vote in (-1, 0, 1):
                cast = column == vote
                for_true = ((truth * counts)[cast].sum() + 1) / (truth @ counts + 3)
                for_false = (((1 - truth) * counts)[cast].sum() + 1) / ((1 - truth) @ counts + 3)
                log_odds[cast] += np.log(for_true / for_false)
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def _inputs(features: np.ndarray) -> np.ndarray:
    """One input per value of each feature, and a constant."""
    columns = [features[:, i] == value for i in range(features.shape[1]) for value in range(-1, 5)]
    return np.column_stack([*columns, np.ones(len(features))]).astype(float)


def train_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression from span features to the estimated truth."""
    inputs = _inputs(features)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(steps):
        error = 1 / (1 + np.exp(-inputs @ weights)) - truth
        weights -= 2.0 * (inputs.T @ (share * error) + 1e-4 * weights)
    return weights


def learn_spans(df: DataFrame, text: str = "text") -> dict[str, np.ndarray]:
    """Classifier weights for each kind, from the votes on all proposed spans of ``df``.

    Only the number of spans per combination of votes and shape reaches the driver; there
    are a few hundred combinations whatever the size of the data.
    """
    propose = lambda texts: pa.array(
        [[[KINDS.index(c.kind), *c.features] for c in candidates(t)] for t in texts], pa.list_(pa.list_(pa.int32()))
    )
    spans = with_text_column(df.select(text), "_spans", propose, "array<array<int>>", text)
    rows = spans.select(F.explode("_spans").alias("features")).groupBy("features").count().collect()
    models = {}
    for k, kind in enumerate(KINDS):
        own = sorted((tuple(r["features"][1:]), r["count"]) for r in rows if r["features"][0] == k)
        if own:
            features, counts = np.array([f for f, _ in own]), np.array([n for _, n in own], dtype=float)
            models[kind] = train_classifier(features, estimate_reliability(features[:, :3], counts), counts)
    return models


def personal_spans(text: str, models: dict[str, np.ndarray]) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, strict) of the personal data in ``text``, by kind and then by start.

    Spans that meet the strict rules always count; others when the classifier says so and
    they overlap no strict one.
    """
    proposed = candidates(text)
    strict = [c for c in proposed if c.strict]
    loose = [c for c in proposed if not c.strict and c.kind in models]
    if loose:
        chances = [(_inputs(np.array([c.features])) @ models[c.kind])[0] for c in loose]
        edges = sorted((c.start, c.end) for c in strict)
        starts, latest = [a for a, _ in edges], np.maximum.accumulate([b for _, b in edges]) if edges else []
        for c, chance in zip(loose, chances):
            before = int(np.searchsorted(starts, c.end))
            if chance > 0 and (not before or latest[before - 1] <= c.start):
                strict.append(c)
    return sorted(((c.kind, c.start, c.end, c.strict) for c in strict), key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(df: DataFrame, models: dict[str, np.ndarray], text: str = "text", into: str = "personal") -> DataFrame:
    """``df`` with the personal data of each text as an array of (kind, start, end, strict) in ``into``.

    Positions count code points.  Null and empty texts have an empty array.
    """
    spans = lambda texts: pa.array(
        [[dict(zip(("kind", "start", "end", "strict"), span)) for span in personal_spans(t, models)] for t in texts],
        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])),
    )
    return with_text_column(df, into, spans, SPANS, text)


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    parts, free = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def mask_personal_data(df: DataFrame, models: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``df`` with the personal data in each text replaced by its kind.  Null texts stay null."""
    mask = lambda texts: pa.array([masked(t, personal_spans(t, models)) for t in texts], pa.string())
    into = free_name(df, "_masked")
    changed = with_text_column(df, into, mask, "string", text)
    return changed.withColumn(text, F.when(F.col(text).isNotNull(), F.col(into))).drop(into)


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of strict spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    models = learn_spans(documents)
    found = find_personal_data(documents, models)
    base = F.filter("personal", lambda s: s["strict"])
    return found.withColumn("base", base).select(
        "doc_id", *map(_count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans")
    )
