"""Find and redact personal data: fixed formats, plus spans chosen by boosted trees.

Generators with high recall propose spans of further kinds, which may overlap.
Boosted trees score them by format and context, and a threshold calibrated on
held-out spans selects. The trees become one Spark expression, so every text is
searched and redacted in its own row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm.staging import documents, staged

# Possessive loops and the look-behinds keep each search linear in the text.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Further kinds: mixed strings such as keys, and long numbers in any grouping.
CANDIDATE_PATTERNS = {
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+",
    "number": r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
}
CONTEXT_CHARS = 24
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
# Spans gathered or cut out together.
BLOCK = 256
# Words before a string that say it is a credential. They label training spans and are no feature.
CREDENTIAL_CUE = r"(?i)(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)[\"' ]*[:=][\"' ]*$"
FEATURES = ("kind", "chars", "digits", "capitals", "small", "marks", "distinct", "inner", "assigned", "quoted", "word_before", "checksum")
TRAINING_SPANS = 20_000
PRECISION = 0.95


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where functions of single items refer to it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda i: F.slice(items, i, BLOCK))


def _running(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]], made: str) -> Column:
    """What ``step`` makes of each item, of type ``made``, with the value carried to the next one.

    Results are gathered in blocks, because adding one to a long array copies it.
    """
    none = F.array().cast(f"array<{made}>")

    def add(s: Column, item: Column) -> Column:
        carried, result = step(s["carry"], item)
        return F.struct(carried.alias("carry"), F.array_append(s["made"], result).alias("made"))

    def add_block(s: Column, block: Column) -> Column:
        # What earlier blocks made stays out of the inner state, which Spark may copy for every item.
        inner = F.aggregate(block, F.struct(s["carry"].alias("carry"), none.alias("made")), add)
        return _bound(inner, lambda b: F.struct(b["carry"].alias("carry"), F.array_append(s["made"], b["made"]).alias("made")))

    start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{made}>>").alias("made"))
    return _bound(items, lambda bound: F.aggregate(_blocks(bound), start, add_block, lambda s: F.flatten(s["made"])))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern from left to right: kind, start, end, value and the text before, in characters."""
    def place(carry: Column, item: Column) -> tuple[Column, Column]:
        start = carry["end"] + F.length(item["gap"])
        before = F.right(F.concat(carry["tail"], item["gap"]), F.lit(CONTEXT_CHARS))
        end = start + F.coalesce(F.length(item["value"]), F.lit(0))
        tail = F.right(F.concat(before, F.coalesce(item["value"], F.lit(""))), F.lit(CONTEXT_CHARS))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), item["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("end"), tail.alias("tail")), span

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("tail"))

    def spans(found: Column) -> Column:
        # The last part follows all matches and has no value.
        steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        placed = F.filter(_running(steps, start, place, SPAN), lambda span: span["value"].isNotNull())
        return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(f"array<{SPAN}>"))

    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighed(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    value, digits = span["value"], _digits(span["value"])
    if kind == "ip":
        small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.length(digits).between(12, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Emails, addresses of machines, card numbers and phone numbers; matches that fail their check are dropped."""

    def valid(kind: str, pattern: str) -> Column:
        return F.filter(_matches(text, kind, pattern), lambda span: _valid(span, kind))

    return F.concat(*(valid(kind, pattern) for kind, pattern in BASE_PATTERNS.items()))


def candidates(text: Column) -> Column:
    """Proposed spans of further kinds, with their features; they may overlap each other and base spans."""
    proposed = F.concat(*(_matches(text, k, p) for k, p in CANDIDATE_PATTERNS.items()))

    def described(span: Column) -> Column:
        value, before = span["value"], span["before"]
        without = lambda chars: (F.length(value) - F.length(F.regexp_replace(value, chars, ""))).cast("double")
        features = {
            "kind": (span["kind"] == "secret"),
            "chars": F.length(value),
            "digits": without("[0-9]"),
            "capitals": without("[A-Z]"),
            "small": without("[a-z]"),
            "marks": without("[^A-Za-z0-9]"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))),
            "inner": F.size(F.split(value, "[0-9]+")),
            "assigned": before.rlike(r"[:=][\"' ]*$"),
            "quoted": before.rlike(r"[\"']$"),
            "checksum": _passes_luhn(_digits(value)),
            "word_before": before.rlike(r"\p{L}[ ]*$"),
        }
        return F.struct(
            span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), before.alias("before"),
            F.struct(*(features[f].cast("double").alias(f) for f in FEATURES)).alias("features"),
        )

    return F.transform(proposed, described)


@dataclass(frozen=True)
class SpanModel:
    """Weighted trees as nested (feature, threshold, left, right) tuples with numbers as leaves."""

    trees: tuple[tuple[float, object], ...] = ()
    threshold: float = float("inf")

    def margin(self, features: Column) -> Column:
        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= F.lit(threshold), value(left)).otherwise(value(right))

        return reduce(lambda a, b: a + b, (F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))


def _tree(node) -> object:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (FEATURES[split.featureIndex()], float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild()))


def _reach(spans: Column, others: Column, until: str, inclusive: bool) -> Column:
    """For each span, the largest end of the other spans that start before its ``until`` (or there, if ``inclusive``); 0 if none."""
    marks = F.transform(others, lambda o: F.struct((2 * o["start"] + int(not inclusive)).alias("at"), F.lit(-1).alias("number"), o["end"].alias("end")))
    asks = F.transform(spans, lambda s, i: F.struct((2 * s[until] + int(inclusive)).alias("at"), i.alias("number"), F.lit(0).alias("end")))

    def pass_by(furthest: Column, item: Column) -> tuple[Column, Column]:
        now = F.greatest(furthest, item["end"])
        return now, F.struct(item["number"].alias("number"), now.alias("reach"))

    seen = _running(F.sort_array(F.concat(marks, asks)), F.lit(0), pass_by, "struct<number:int,reach:int>")
    return F.transform(F.sort_array(F.filter(seen, lambda s: s["number"] >= 0)), lambda s: s["reach"])


def train(docs: DataFrame, text_col: str = "text", sample: int = TRAINING_SPANS, precision: float = PRECISION) -> SpanModel:
    """Learn which proposed spans are private, from spans whose nature is known.

    A span that a valid base span overlaps, or that a credential's name precedes,
    is private; other proposals count as harmless. Copies of a text count once.
    At most ``sample`` proposals are used, the first by a hash. A fifth of them is held out, and the threshold
    is the lowest margin above which that part is ``precision`` pure. With no
    proposals of both sorts, the model selects nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(base_spans(text).alias("base"), candidates(text).alias("proposed"), F.xxhash64(text).alias("doc"))
    reach = _reach(F.col("proposed"), F.col("base"), "end", inclusive=False)
    spans = found.select("doc", F.inline(F.arrays_zip(F.col("proposed").alias("c"), reach.alias("reach"))))
    private = (F.col("reach") > F.col("c.start")) | F.col("c.before").rlike(CREDENTIAL_CUE)
    order = F.xxhash64("doc", "c.start", "c.end")
    rows = staged(
        spans.select(private.cast("double").alias("label"), order.alias("order"), "c.features.*").dropDuplicates(["order"]).orderBy("order", *FEATURES).limit(sample), "labelled_spans"
    )
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.coalesce(1).sortWithinPartitions("order", *FEATURES))
    held = F.pmod("order", F.lit(5)) == 0
    fit, test = rows.filter(~held), rows.filter(held)
    if fit.select("label").distinct().count() < 2:
        return SpanModel()
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(fit)
    trees = tuple((float(w), _tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees))
    # The sample's size is fixed, and so is the number of held-out margins.
    scored = model.transform(test).select("label", vector_to_array("rawPrediction")[1].alias("margin")).orderBy(F.desc("margin"), "label").collect()
    threshold, private_so_far = float("inf"), 0
    for n, row in enumerate(scored, 1):
        private_so_far += row["label"]
        last_of_tie = n == len(scored) or scored[n]["margin"] < row["margin"]
        if last_of_tie and private_so_far >= precision * n:
            threshold = row["margin"]
    return SpanModel(trees, threshold - 1e-9)


def private_spans(text: Column, model: SpanModel) -> tuple[Column, Column]:
    """Base spans, and the further spans that the model selects."""
    base = base_spans(text)
    chosen = F.filter(candidates(text), lambda c: model.margin(c["features"]) >= F.lit(model.threshold)) if model.trees else F.filter(candidates(text), lambda c: F.lit(False))
    return base, chosen


def find_private(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the arrays ``__base`` and ``__more`` of (start, place of the kind, end, kind), in order.

    A further span is left out only if one base span covers it whole. A null or
    empty text has no spans. Rows and other columns stay as they are.
    """
    kinds = [*BASE_PATTERNS, *CANDIDATE_PATTERNS]
    place = lambda s: reduce(lambda rest, k: F.when(s["kind"] == k[1], k[0]).otherwise(rest), enumerate(kinds), F.lit(len(kinds)))
    ordered = lambda spans: F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    base, more = private_spans(F.coalesce(F.col(text_col), F.lit("")), model)
    found = docs.withColumn("__base", ordered(base)).withColumn("__more", ordered(more))
    reach = _reach(F.col("__more"), F.col("__base"), "start", inclusive=True)
    left = F.zip_with("__more", reach, lambda c, r: F.when(r < c["end"], c))
    return found.withColumn("__more", F.filter(left, lambda c: c.isNotNull()))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, counts of base spans by kind, their digest, and all spans."""
    found = find_private(docs.select(id_col, text_col), model, text_col)
    count = lambda kind: F.size(F.filter("__base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        id_col, *map(count, BASE_PATTERNS), F.sha2(_joined(F.col("__base")), 256).alias("base_sha256"),
        _joined(F.sort_array(F.concat("__base", "__more"))).alias("spans"),
    )


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with each private span replaced by its kind in angle brackets; overlapping ones go together."""
    # The row travels as one value, so that no column of it can clash with those of the spans.
    found = find_private(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")), model)
    spans, text = F.sort_array(F.concat("__base", "__more")), F.col("text")

    def cut(done: Column, span: Column) -> tuple[Column, Column]:
        piece = F.struct(done.alias("start"), span["start"].alias("end"), span["kind"].alias("kind"))
        return F.greatest(done, span["end"]), F.when(span["start"] >= done, piece)

    pieces = F.filter(_running(spans, F.lit(0), cut, "struct<start:int,end:int,kind:string>"), lambda p: p.isNotNull())

    def joined(block: Column) -> Column:
        first = block[0]["start"]
        # Places are counted from the text's start, so a block's own text is taken out first.
        own = F.substr(text, first + 1, F.element_at(block, -1)["end"] - first)
        part = lambda t: F.transform(block, lambda p: F.concat(F.substr(t, p["start"] - first + 1, p["end"] - p["start"]), F.lit("<"), p["kind"], F.lit(">")))
        return _bound(own, lambda t: F.array_join(part(t), ""))

    rest = F.substr(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1)
    clean = F.concat(_bound(pieces, lambda p: F.array_join(F.transform(_blocks(p), joined), "")), rest)
    changed = F.when(F.size("__base") + F.size("__more") > 0, clean).otherwise(text)
    return found.select(F.col("row").withField(text_col, changed).alias("row")).select("row.*")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions and further spans found by the model."""
    docs = documents(spark, data_dir)
    return span_report(docs, train(docs))


def redacted_documents(docs: DataFrame) -> DataFrame:
    """All documents with personal data replaced; ``n_chars``, where there is one, follows the new text."""
    clean = redact(docs, train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
