"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Four strict patterns with checks give the spans that always count.  Looser generators propose more,
such as numbers in unusual notation or addresses spelled with "at" and "dot".  Boosted trees
learn from the form of a proposal and the words before it what confirmed data look like; proposals whose
probability passes their kind's calibrated threshold count as well.

Only DataFrame functions are used.  Patterns keep to possessive repeats and begin where a run of
their characters does, so that a text of any length is searched in linear time.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
#: ``(?<!x)|\G`` stands for: where a run of x begins, or where the last match ended inside one.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:(?<![0-9])(?<![0-9][ -])|\G)[0-9]++(?:[ -][0-9]++)++|(?:(?<![0-9])(?<![0-9][ -])|\G)[0-9]{2,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "spelled": r"(?i)(?<![\w.%+-])[\w.%+-]++ ?(?:@|\(at\)|\[at\]) ?[\w-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]++)++",
    "number": r"(?<![0-9])[0-9]++(?:[ ().,/_-]{1,3}+[0-9]++)*+",
}
CUES = r"(?i)(mail|contact|tel|phone|call|fax|mobile|card|visa|account|ip|address|host)\W*$"
CONTEXT = 16
#: Among held-out proposals above a threshold, at least this share is confirmed data.
PRECISION = 0.9
FEATURES = ["digits", "letters", "marks", "dots", "blanks", "parts", "longest", "plus", "at", "cue", "glued"]


def _matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: doc_id, pattern, start and end in characters, match, before, after."""
    whole = F.coalesce("text", F.lit(""))
    rows = []
    for name, pattern in (STRICT | LOOSE).items():
        if name in ("email", "spelled"):
            may = whole.contains("@") if name == "email" else whole.rlike(r"@|(?i)[(\[]at[)\]]")
        else:
            may = whole.contains("+") if name == "phone" else whole.rlike("[0-9]{2}|[0-9][ .(),/_-]")
        hits = F.when(may, F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)))
        rows.append(F.struct(F.lit(name).alias("pattern"), F.lit(pattern).alias("regex"), hits.alias("hits")))
    found = docs.select("doc_id", whole.alias("text"), F.explode(F.array(*rows)).alias("p")).filter(F.size("p.hits") > 0)
    # Between the matches of a pattern lie the pieces that it splits the text into.
    pieces = F.transform(
        F.split("text", F.col("p.regex"), F.lit(-1)),
        lambda x: F.struct(
            F.char_length(x).alias("size"), F.substring(x, -CONTEXT, CONTEXT).alias("end"), F.substring(x, 1, 1).alias("first")
        ),
    )
    found = found.select("doc_id", "p.pattern", "p.hits", pieces.alias("pieces"))
    found = found.select("doc_id", "pattern", F.posexplode(F.arrays_zip("hits", "pieces", F.slice("pieces", 2, F.size("pieces")).alias("next"))))
    found = found.filter(F.col("col.hits").isNotNull()).select(
        "doc_id", "pattern", "pos", F.col("col.hits").alias("match"), F.col("col.pieces.size").alias("gap"),
        F.col("col.pieces.end").alias("before"), F.col("col.next.first").alias("after"),
    )
    so_far = Window.partitionBy("doc_id", "pattern").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("match")
    end = F.sum(F.col("gap") + size).over(so_far)
    return found.withColumn("end", end).withColumn("start", F.col("end") - size).drop("gap", "pos")


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _confirmed() -> Column:
    """Does a match of a strict pattern pass its kind's check?"""
    match, digits = F.col("match"), _digits(F.col("match"))
    n = F.length(digits)
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(F.col("pattern") == "email", True)
        .when(F.col("pattern") == "ip", small)
        .when(F.col("pattern") == "card", F.when(n.between(13, 19), _passes_luhn(digits)).otherwise(False))
        .when(F.col("pattern") == "phone", n.between(9, 15))
        .otherwise(False)
    )


def _with_features(proposals: DataFrame) -> DataFrame:
    match, digits = F.col("match"), _digits(F.col("match"))
    count = lambda pattern: F.length(F.regexp_replace(match, pattern, "")).cast("double")
    runs = F.transform(F.split(match, "[^0-9]+"), F.length)
    features = {
        "digits": F.length(digits).cast("double"), "letters": count(r"[^\p{L}]"), "marks": count(r"[\p{L}0-9 ]"),
        "dots": count(r"[^.]"), "blanks": count(r"[^ ]"), "parts": F.size(runs).cast("double"),
        "longest": F.array_max(runs).cast("double"), "plus": F.col("before").rlike(r"\+\(?$").cast("double"),
        "at": match.contains("@").cast("double"), "cue": F.col("before").rlike(CUES).cast("double"),
        "glued": (F.col("before").rlike(r"[\w]$") | F.coalesce(F.col("after"), F.lit("")).rlike(r"^\w")).cast("double"),
    }
    return proposals.withColumns(features)


def _proposed(matches: DataFrame, base: DataFrame) -> DataFrame:
    """Loose matches, with the kind that they may be of and whether a confirmed span meets them."""
    n = F.length(_digits(F.col("match")))
    kind = (
        F.when(F.col("pattern") == "spelled", "email")
        .when(F.col("match").rlike(r"^[0-9]+([^0-9]+[0-9]+){3}$") & (n <= 12) & F.col("match").contains("."), "ip")
        .when(n.between(13, 19), "card").when(n.between(9, 12), "phone")
    )
    loose = matches.filter(F.col("pattern").isin(*LOOSE)).withColumn("kind", kind).filter("kind is not null")
    spans = base.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    meets = F.exists("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    return loose.join(spans, "doc_id", "left").withColumn("known", F.coalesce(meets, F.lit(False))).drop("spans")


def _selected(proposals: DataFrame) -> DataFrame | None:
    """Proposals beyond the confirmed spans that the trees take for personal data; None if nothing can be learnt."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = _with_features(proposals)
    held = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(4)) == 0
    # All proposals count; those of the same form are one row, weighted by their number.
    forms = assembler.transform(
        rows.groupBy(*FEATURES, "kind", F.col("known").cast("double").alias("label"), held.alias("held"))
        .agg(F.count("*").cast("double").alias("weight"))
    ).select("features", "kind", "label", "held", "weight").checkpoint()
    if forms.filter("not held").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight").fit(forms.filter("not held"))
    chance = F.floor(vector_to_array("probability")[1] * 100)
    # From the top down: the lowest step whose proposals, and all above, are confirmed often enough.
    steps = model.transform(forms.filter("held")).groupBy("kind", chance.alias("step")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")
    )
    above = Window.partitionBy("kind").orderBy(F.desc("step"))
    thresholds = (
        steps.withColumn("share", F.sum("right").over(above) / F.sum("all").over(above))
        .filter(F.col("share") >= PRECISION).groupBy("kind").agg(F.min("step").alias("threshold"))
    )
    return (
        model.transform(assembler.transform(rows.filter("not known"))).join(F.broadcast(thresholds), "kind")
        .filter(chance >= F.col("threshold")).select("doc_id", "kind", "start", "end", F.lit(False).alias("base"))
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """All personal data in ``docs`` (doc_id, text).

    One row per span: doc_id, kind, start and end in characters (end exclusive), and whether it is
    a confirmed match of a strict pattern (``base``).  Null and empty texts have none.
    """
    # The matches are few and are used several times, by the trees as well.
    matches = _matches(docs).checkpoint()
    base = matches.filter(_confirmed()).select("doc_id", F.col("pattern").alias("kind"), "start", "end", F.lit(True).alias("base"))
    more = _selected(_proposed(matches, base))
    return base if more is None else base.union(more)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Confirmed spans per kind and document, and all spans as kind:start:end, comma-joined."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    named = F.struct(order.alias("order"), "start", "end", F.concat_ws(":", "kind", "start", "end").alias("name"))
    joined = lambda rows: F.array_join(F.transform(F.array_sort(rows), lambda x: x["name"]), ",")
    found = personal_spans(docs).groupBy("doc_id").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS],
        joined(F.collect_list(F.when(F.col("base"), named))).alias("base_spans"), joined(F.collect_list(named)).alias("spans"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base_spans", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced as one, named for the first.  Other columns stay as they are.
    """
    before = Window.partitionBy("doc_id").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    apart = F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True)).cast("int")
    spans = (
        personal_spans(docs).withColumn("apart", apart).withColumn("island", F.sum("apart").over(until))
        .groupBy("doc_id", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("__spans"))
    )
    text, found = F.col("text"), F.col("__spans")
    # Each span brings the text since the one before it.
    since = lambda i: F.when(i == 0, 0).otherwise(found[F.greatest(i - 1, F.lit(0))]["end"])
    parts = F.transform(found, lambda x, i: F.concat(
        F.substring(text, since(i) + 1, x["start"] - since(i)), F.lit("["), F.upper(x["kind"]), F.lit("]")
    ))
    rest = F.substring(text, F.element_at(found, -1)["end"] + 1, F.char_length(text))
    new = F.when(found.isNotNull(), F.concat(F.array_join(parts, ""), rest)).otherwise(text)
    return docs.join(spans, "doc_id", "left").withColumn("text", new).select(docs.columns)
