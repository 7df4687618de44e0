"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Generous patterns propose spans.  Those that have the strict form of their kind and pass its
checks are always kept.  Boosted trees learn from these, and from the ones that fail the checks,
how the characters and the surroundings of personal data look, and decide on proposals in
other forms.  Everything runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# Strict forms.  Possessive loops and single characters instead of repeated groups keep matching
# linear and its stack flat on long runs.  Separators that can't be inside a match are masked
# first, one character by one, so positions stay.
_MASKS = {
    "email": (r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\.", "%"),
    "card": (r"[ -](?![0-9])|(?<![0-9])[ -]", ","),
}
_STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9][0-9 -]++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Other forms that people write: these are only kept if the trees say so.
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]++",
    "ip": r"(?<![0-9.])[0-9]{1,3} ?\. ?[0-9]{1,3} ?\. ?[0-9]{1,3} ?\. ?[0-9]{1,3}(?![0-9.])",
    "card": r"(?<![0-9./_])[0-9]{4}[./_][0-9]{4}[./_][0-9]{4}[./_][0-9]{2,4}(?![0-9])",
    "phone": r"(?<![0-9+.(-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
}
_IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: Words that announce each kind.
_CUES = {"email": "mail|contact|@", "ip": r"\bip\b|address|host|server", "card": "card|visa|credit|pay",
         "phone": "phone|tel|call|mobile|fax"}
_BEFORE = 24
_FEATURES = ("kind", "length", "digits", "separators", "groups", "checksum", "small_parts", "cue", "joined_left", "joined_right")


#: Running totals are taken in parts of this many values, since an array that grows value by value is copied each time.
_PART = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _totals_before(sizes: Column) -> Column:
    """For each of an array of sizes, the sum of those before it."""

    def add(state: Column, size: Column) -> Column:
        return F.struct((state["at"] + size).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))

    def totals(values: Column, start: Column) -> Column:
        empty = F.array().cast("array<int>")
        return F.aggregate(values, F.struct(start.alias("at"), empty.alias("out")), add, lambda state: state["out"])

    def joined(parts: Column) -> Column:
        sums = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, size: total + size))
        return _bound(totals(sums, F.lit(0)), lambda starts: F.flatten(
            F.transform(parts, lambda part, i: totals(part, F.get(starts, i)))))

    count = F.floor((F.size(sizes) - 1) / _PART).cast("int")
    return _bound(F.transform(F.sequence(F.lit(0), count), lambda i: F.slice(sizes, i * _PART + 1, _PART)), joined)


def _matches(text: Column, pattern: str, use: Callable[..., Column]) -> Column:
    """``use(start, value, before, after)`` for all matches: position in characters, text, and what lies around.

    Positions come from the lengths of matches and of what lies between them, so each character
    is looked at a fixed number of times, however many matches there are.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def located(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0)))
        none = F.struct(F.lit("").alias("gap"), F.lit("").alias("match"))
        around = F.arrays_zip(F.concat(F.array(none), parts).alias("last"), parts.alias("own"), F.slice(parts, 2, F.size(parts)).alias("next"),
                              _bound(sizes, _totals_before).alias("at"))
        return F.transform(F.transform(F.slice(around, 1, F.size(parts) - 1), found), lambda m: use(
            m["start"], m["value"], m["before"], m["after"]))

    def found(part: Column) -> Column:
        own, following = part["own"], part["next"]
        before = F.substring(F.concat(part["last"]["match"], own["gap"]), -_BEFORE, _BEFORE)
        after = F.substring(F.concat(following["gap"], F.coalesce(following["match"], F.lit(""))), 1, 1)
        return F.struct((part["at"] + F.length(own["gap"])).alias("start"), own["match"].alias("value"),
                        before.alias("before"), after.alias("after"))

    return _bound(parts, lambda parts: F.when(F.size(parts) > 1, located(parts)))


def _checksum(digits: Column) -> Column:
    """Luhn: every second digit from the right counts double, digits of sums added."""
    size = F.length(digits)
    values = F.transform(F.split(digits, ""), lambda d, i: F.when((size - i) % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _candidate(kind: str, strict: bool, start: Column, value: Column, before: Column, after: Column) -> Column:
    """A proposed span with whether it is sure, and what the trees look at."""
    end = start + F.length(value)
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    checksum = F.when(size.between(12, 19), _checksum(digits)).otherwise(False)
    small = value.rlike(_IP_PARTS)
    passed = {"email": F.lit(True), "ip": small, "card": size.between(14, 19) & checksum, "phone": size.between(10, 15)}
    before = F.lower(before)
    features = {
        "kind": F.lit(KINDS.index(kind)), "length": end - start, "digits": size, "separators": end - start - size,
        "groups": F.size(F.split(value, "[^0-9A-Za-z]+")), "checksum": checksum, "small_parts": small,
        "cue": before.rlike(_CUES[kind]), "joined_left": before.rlike("[0-9a-z_=]$"),
        "joined_right": after.rlike("[0-9A-Za-z_=]")}
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                    F.lit(strict).alias("strict"), (F.lit(strict) & passed[kind]).alias("sure"),
                    F.array(*[features[name].cast("double") for name in _FEATURES]).alias("features"))


def _candidates(text: Column) -> Column:
    """All proposed spans of a text; texts without digits or signs of an address are skipped."""
    digit = text.rlike("[0-9]")
    has = {(kind, strict): digit for kind in KINDS for strict in (True, False)}
    has["email", True] = text.contains("@")
    has["email", False] = text.contains("(at)") | text.contains("[at]")
    has["phone", True] = digit & text.contains("+")
    has["ip", True] = has["ip", False] = digit & text.contains(".")

    def proposed(kind: str, strict: bool) -> Column:
        masked = F.regexp_replace(text, *_MASKS[kind]) if strict and kind in _MASKS else text
        return _matches(masked, (_STRICT if strict else _LOOSE)[kind], partial(_candidate, kind, strict))

    return F.flatten(F.array_compact(F.array(*[F.when(worth, proposed(*form)) for form, worth in has.items()])))


def _judged(found: DataFrame) -> DataFrame | None:
    """Spans in other forms that the trees accept, by row; None if there is nothing to learn from.

    The trees learn from every proposal of strict form.  Proposals that look the same to them are one
    training row with their number as weight, and sure and failed ones weigh the same in all.  The cut
    is the lowest score above that of 99 in 100 failed proposals, and at least one half.
    """
    strict = found.select(F.explode("candidates").alias("c")).where("c.strict")
    seen = stored(strict.groupBy("c.features", "c.sure").agg(F.count("*").alias("n")), "span-looks")
    counts = {r["sure"]: r["n"] for r in seen.groupBy("sure").agg(F.sum("n").alias("n")).collect()}
    if len(counts) < 2:
        return None
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="vector")

    def spread(rows: DataFrame, features: str) -> DataFrame:
        return assembler.transform(rows.select("*", *[F.col(features)[i].alias(name) for i, name in enumerate(_FEATURES)]))

    weight = F.col("n") * F.when(F.col("sure"), 1 / counts[True]).otherwise(1 / counts[False]) * sum(counts.values()) / 2
    training = spread(seen, "features").select("vector", "n", F.col("sure").cast("double").alias("label"), weight.alias("weight"))
    model = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=8, maxDepth=4, seed=7).fit(training)
    chance = vector_to_array("probability")[1]
    cut = model.transform(training).where("label = 0").agg(F.percentile(chance, 0.99, F.col("n"))).first()[0]
    others = spread(found.select("doc_id", "text_key", F.explode("candidates").alias("c")).where("not c.strict"), "c.features")
    return (model.transform(others).where(chance > max(0.5, cut)).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("c.start", "c.kind", "c.end")).alias("more")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id, base and spans, one
    row per input row: arrays of (start, kind, end) ordered by start, with kind an index of
    ``KINDS`` and positions in characters, end exclusive.  ``base`` has the spans of strict form
    that pass the checks of their kind, ``spans`` those and the ones that the trees add where no
    other span of that kind lies.  A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), _candidates(F.col("text")).alias("candidates")), "span-candidates")
    base = F.array_sort(F.transform(F.filter("candidates", lambda c: c["sure"]),
                                    lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"))))
    rows = found.select("doc_id", "text_key", base.alias("base"))
    judged = _judged(found)
    if judged is None:
        return rows.select("doc_id", "base", F.col("base").alias("spans"))
    rows = rows.join(stored(judged, "judged-spans"), ["doc_id", "text_key"], "left")
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["kind"] == m["kind"]) & (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return rows.select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", apart))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    name = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def add(state: Column, span: Column) -> Column:
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.get(name, span["kind"]))
        new = F.struct(span["end"].alias("at"), kept.alias("out"))
        return F.when(span["start"] >= state["at"], new).otherwise(state)

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, first, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
