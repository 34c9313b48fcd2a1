"""Personal data in texts by weak supervision.

Patterns propose spans: e-mail and IP addresses, card and phone numbers, and secrets such as
access tokens. Four labelers vote on each span: the kind's own rule, a gazetteer, the words
before it and its shape. No rule tells a secret from a checksum, so there the others decide. Expectation
maximisation estimates how far each can be trusted, and a logistic classifier is trained on
the resulting probabilities. Spans that satisfy their rule are always reported; the
classifier adds those it is sure of. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import stored, table

KINDS = ("email", "ip", "card", "phone", "secret")
#: Leftmost matches as of the plain patterns; look-behinds and possessive runs keep long texts linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}",
}
#: Endings of mail domains, first digits of card issuers, and country codes of phone numbers,
#: and how access keys of well-known services begin.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl)$",
    "ip": r"^(?!(?:0|127|22[4-9]|2[3-9][0-9])\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:AKIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abps]-|eyJ)",
}
#: Words before a span that speak for its kind, and words that speak for another number.
CONTEXT = {
    "email": r"\b(?:e-?mail|mail|contact|write|reach|from|to)\b",
    "ip": r"\b(?:ip|host|server|address|client|login)\b",
    "card": r"\b(?:card|visa|mastercard|credit|payment|pay)\b",
    "phone": r"\b(?:phone|tel|call|mobile|cell|fax|contact)\b",
    "secret": r"(?:token|secret|passw(?:or)?d|passphrase|key|credentials?|bearer)['\"]?\s*(?:[:=]+|\bis\b)?>?\s*['\"]?$",
}
OTHER_CONTEXT = r"\b(?:version|v|isbn|order|invoice|id|serial|section|chapter|sku|hash)\b"
SHAPE = {
    "email": r"^[A-Za-z][^@]*@", "ip": r"^(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
    "card": r"^(?:[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$", "phone": r"^\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]",
    "secret": r"^(?=(?:[A-Za-z_+-]*+[0-9]){4})[A-Za-z0-9_+-]{20,}+=*$",
}
LABELERS = ("rule", "gazetteer", "context", "shape")
#: How often each labeler is believed to say yes to personal data and to anything else, which weighs as
#: much as `BELIEF` votes. Corpora in which nearly all spans are of one sort would not tell otherwise.
BELIEVED = {"rule": (0.95, 0.1), "gazetteer": (0.9, 0.4), "context": (0.95, 0.05), "shape": (0.95, 0.5)}
BELIEF = 50
#: Characters before a span that give its context, and matches that are placed together.
BEFORE, BLOCK = 30, 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _rule(kind: str, value: Column) -> Column:
    """Whether a match satisfies its kind's rule."""
    byte = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    size = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"),
            "card": size.between(16, 19) & F.call_function("luhn_check", _digits(value)), "phone": size.between(8, 15)}[kind]


MATCHES = "array<struct<start:int,value:string,before:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches: (start, value, before), the last being the `BEFORE` characters that precede the match.

    Starts are summed up from what lies between the matches, block by block, so that a text
    with very many matches takes no more time for each.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(values)).alias("gap"), values.alias("value"))
    none, last = F.array().cast(MATCHES), lambda *parts: F.right(F.concat(*parts), F.lit(BEFORE))
    state = lambda at, before, found: F.struct(at.alias("at"), before.alias("before"), found.alias("found"))

    def add(sofar: Column, piece: Column) -> Column:
        start, before = sofar["at"] + F.length(piece["gap"]), last(sofar["before"], piece["gap"])
        match = F.struct(start.alias("start"), piece["value"].alias("value"), before.alias("before"))
        return state(start + F.length(piece["value"]), last(before, piece["value"]), F.concat(sofar["found"], F.array(match)))

    def add_block(sofar: Column, block: Column) -> Column:
        inner = F.aggregate(block, state(sofar["at"], sofar["before"], none), add)
        return F.get(F.transform(F.array(inner), lambda x: state(x["at"], x["before"], F.concat(sofar["found"], F.array(x["found"])))), F.lit(0))

    blocks = F.get(F.transform(F.array(pieces), lambda whole: F.transform(
        F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), lambda i: F.slice(whole, i, F.lit(BLOCK)))), F.lit(0))
    found = F.aggregate(blocks, state(F.lit(0), F.lit(""), F.array().cast(f"array<{MATCHES}>")), add_block, lambda end: F.flatten(end["found"]))
    return F.when(text.rlike(pattern), found)


def _votes(kind: str, before: Column, value: Column) -> list[Column]:
    """1, 0 or, to abstain, -1 from each labeler."""
    before = F.lower(before)
    if kind == "secret":
        # Any key may lack a known beginning, but hardly one stands in a text without being named.
        known = F.when(value.rlike(GAZETTEER[kind]), 1).otherwise(-1)
        return [F.lit(-1), known, before.rlike(CONTEXT[kind]).cast("int"), value.rlike(SHAPE[kind]).cast("int")]
    context = F.when(before.rlike(CONTEXT[kind]), 1).when(before.rlike(OTHER_CONTEXT), 0).otherwise(-1)
    plain = _digits(value) if kind == "card" else value
    return [_rule(kind, value).cast("int"), plain.rlike(GAZETTEER[kind]).cast("int"), context, value.rlike(SHAPE[kind]).cast("int")]


def propose_spans(docs: DataFrame) -> DataFrame:
    """Rows with `spans`: kind (its number), start, end, value and votes of every match, by kind and start."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select("*", *(_matches(F.col("text"), PATTERNS[k]).alias(k) for k in KINDS))
    describe = lambda i, kind: F.transform(F.coalesce(kind, F.array().cast(MATCHES)), lambda m: F.struct(
        F.lit(i).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value"),
        *(v.alias(name) for name, v in zip(LABELERS, _votes(kind, m["before"], m["value"])))))
    return found.select("doc_id", F.concat(*(describe(i, k) for i, k in enumerate(KINDS))).alias("spans"))


def estimate_reliability(patterns: DataFrame, rounds: int = 12) -> dict[str, tuple[float, float]]:
    """How often each labeler says yes to personal data and to anything else, and under `prior` its share.

    `patterns` holds each combination of votes with its number `n`. Abstentions tell nothing.
    """
    known = BELIEVED | {"prior": (0.5, 0.5)}
    for _ in range(rounds):
        rows = patterns.withColumn("p", posterior(known))
        sums = rows.agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("p")).alias("yes"), *(
            F.sum(F.when(F.col(name) >= 0, F.col("n") * weight * value)).alias(f"{name}_{label}_{part}")
            for name in LABELERS for label, weight in (("yes", F.col("p")), ("no", 1 - F.col("p")))
            for part, value in (("ones", F.col(name)), ("votes", F.lit(1))))).first()
        rate = lambda name, label, believed: ((sums[f"{name}_{label}_ones"] or 0) + BELIEF * believed) / ((sums[f"{name}_{label}_votes"] or 0) + BELIEF)
        share = (sums["yes"] + BELIEF / 2) / (sums["all"] + BELIEF)
        known = {name: (rate(name, "yes", yes), rate(name, "no", no)) for name, (yes, no) in BELIEVED.items()} | {"prior": (share, 1 - share)}
    return known


def posterior(known: dict[str, tuple[float, float]]) -> Column:
    """Probability that a span is personal data, given its votes."""
    joint = []
    for side in (0, 1):
        chance = F.lit(known["prior"][side])
        for name in LABELERS:
            yes = known[name][side]
            chance = chance * F.when(F.col(name) == 1, yes).when(F.col(name) == 0, 1 - yes).otherwise(1.0)
        joint.append(chance)
    return joint[0] / (joint[0] + joint[1])


def _features(span: dict[str, Column]) -> list[Column]:
    """Votes as -1, 0 (abstained) and 1, and the kind."""
    votes = [F.when(span[name] == 1, 1.0).when(span[name] == 0, -1.0).otherwise(0.0) for name in LABELERS]
    return votes + [(span["kind"] == i).cast("double") for i in range(1, len(KINDS))]


def train_classifier(spans: DataFrame) -> tuple[list[float], float]:
    """Weights and intercept of the span classifier; without spans it accepts nothing."""
    patterns = stored(spans.groupBy("kind", *LABELERS).agg(F.count("*").alias("n")), "votes")
    if patterns.isEmpty():
        return [0.0] * (len(LABELERS) + len(KINDS) - 1), -10.0
    soft = patterns.withColumn("p", posterior(estimate_reliability(patterns)))
    names = [f"f{i}" for i in range(len(LABELERS) + len(KINDS) - 1)]
    features = _features({c: F.col(c) for c in ("kind", *LABELERS)})
    rows = soft.select(*(f.alias(n) for f, n in zip(features, names)), F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")))))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    return [float(x) for x in model.coefficients], float(model.intercept)


def find_personal_data(docs: DataFrame, sure: float = 0.9) -> DataFrame:
    """Spans of personal data in each text: (doc_id, spans), one row per input row.

    A span has kind, start, end (code points, end exclusive), value, `rule` (1 if it satisfies
    its kind's rule, -1 if the kind has none) and `probability`. Those that satisfy the rule are
    all there; others need a probability of `sure`. A null or empty text has none. Other columns are ignored.
    """
    proposed = stored(propose_spans(docs), "proposed")
    weights, intercept = train_classifier(proposed.select(F.inline("spans")))

    def judged(span: Column) -> Column:
        total = sum((w * f for w, f in zip(weights, _features({c: span[c] for c in ("kind", *LABELERS)}))), F.lit(intercept))
        return F.struct(*(span[c] for c in ("kind", "start", "end", "value", "rule")), (1 / (1 + F.exp(-total))).alias("probability"))

    return proposed.select("doc_id", F.filter(F.transform("spans", judged), lambda s: (s["rule"] == 1) | (s["probability"] >= sure)).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the corpus."""
    names = F.array(*map(F.lit, KINDS))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    found = find_personal_data(table(spark, data_dir, "documents")).withColumn("base", F.filter("spans", lambda s: s["rule"] == 1))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS) if k != "secret"),
                        F.sha2(places("base").cast("binary"), 256).alias("base_sha256"), places("spans").alias("spans"))
