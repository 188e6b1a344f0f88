"""Finding personal data: e-mail and IP addresses, card and phone numbers, and secrets such as access tokens.

Strict patterns with their checks find the plain cases; those always count.  Wide patterns
propose further, overlapping spans, such as a phone number without its plus sign or an address that
is spelt out.  Gradient-boosted trees judge these by format and by the words before them.  The trees
learn on the corpus itself: positive examples are spans that the strict rules accept, rewritten into
the wider forms; negative ones are proposals that can't be right, such as a wrong check digit.  A
proposal is added if it could be right and its score reaches the level at which nearly all examples, scored by
trees that didn't learn on them, are positive ones.

Secrets have no strict pattern, so all of them come through the trees: strings assigned to a name such as
``password`` are the positive examples, long words and strings without such a name nearby the negative ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, text_or_empty
from canvass.plans.workspace import new_output_dir, written

KINDS = ("email", "ip", "card", "phone", "secret")
EMAIL, IP, CARD, PHONE, SECRET = range(5)

#: The strict patterns, by kind; secrets have none.  Look-behinds and possessive repeats only keep them linear in long texts.
STRICT = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)

#: Any run of digits with up to two separators between them, and anything written like an address.
WIDE_NUMBER = r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}+[0-9])++"
WIDE_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?+(?:[(\[]at[)\]]|@) ?+[A-Za-z0-9-]++(?: ?+(?:[(\[]dot[)\]]|\.) ?+[A-Za-z0-9-]++)++"

#: Any long run of the characters that keys and tokens are written in, and how many groups of digits a secret has at least.
WIDE_SECRET = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
SECRET_DIGIT_GROUPS = 3

#: The names of secrets, as they stand before a value that is assigned to them.
SECRET_NAME = r"(?i)(?:token|secret|passw(?:or)?d|pwd|credential|(?:api|access|private)[ _-]?key)"
ASSIGNED = SECRET_NAME + r"""["']?\s*[:=]\s*["']?$"""

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Characters before a span that count as its context, and words there that point to each kind.
CONTEXT = 40
CUES = (r"(?i)mail|contact|write", r"(?i)\bip\b|server|host|address", r"(?i)card|visa|master|credit|pay", r"(?i)phone|call|tel|mobile|fax", SECRET_NAME)

#: An address in any form: a full stop with a space after it ends a sentence, and the last part has letters only.
ADDRESS = r"^[A-Za-z0-9][A-Za-z0-9._%+-]*+ ?(?:[(\[]at[)\]]|@) ?[A-Za-z0-9-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]++)*(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z]{2,}$"

#: The share of positive examples that a threshold needs.
PRECISION = 0.98

#: Parts of the examples; each is scored by trees that learnt on the rest.
PARTS = 2


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit: from the right, every second digit counts double."""
    places = F.sequence(F.lit(1), F.length(digits))
    last_first = F.reverse(digits)
    worth = F.transform(places, lambda i: F.substring(last_first, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(worth, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def is_valid(kind: Column, span: Column) -> Column:
    """The checks that a strict match must pass: numbers up to 255, a check digit, or 9 to 15 digits."""
    digits = _digits(span)
    card = F.length(digits).between(13, 19) & F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return (
        F.when(kind == EMAIL, True)
        .when(kind == IP, span.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$"))
        .when(kind == CARD, card)
        .otherwise(F.length(digits).between(9, 15))
    )


def _matches(text: Column, pattern: str, number: int) -> Column:
    """All matches of a pattern in a text: its number, the length of text since the last match, the end of that text, and the match."""
    gaps, spans = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(spans)),
        spans,
        lambda gap, span: F.struct(F.lit(number).alias("pattern"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"), span.alias("span")),
    )
    return F.when(text.rlike(r"[0-9@]|[(\[]at[)\]]"), pairs).otherwise(F.array().cast("array<struct<pattern:int,gap:int,before:string,span:string>>"))


def find_spans(docs: DataFrame) -> DataFrame:
    """Matches of all patterns: row_id, pattern (kinds 0 to 3, wide 4 to 6), begin, end, before, span.

    ``docs`` has row_id and ``found``, the arrays of matches.  Positions count code points.
    """
    each = docs.select("row_id", F.posexplode("found").alias("i", "m")).select("row_id", "i", "m.*")
    until = Window.partitionBy("row_id", "pattern").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("span")).over(until).cast("bigint")
    return each.withColumn("end", end).withColumn("begin", F.col("end") - F.length("span")).select("row_id", "pattern", "begin", "end", "before", "span")


def rewritten(kind: Column, before: Column, span: Column) -> Column:
    """An accepted span in the wider forms of its kind: an array of (before, span)."""
    name, host = F.substring_index(span, "@", 1), F.substring_index(span, "@", -1)
    plain = F.regexp_replace(before, r"\+$", "")
    addresses = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in ((" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."))]
    forms = (
        F.when(kind == EMAIL, F.array(*addresses))
        .when(kind == CARD, F.array(*[F.regexp_replace(_digits(span), "(.{4})(?=.)", f"$1{mark}") for mark in (".", "  ")]))
        .otherwise(F.array_distinct(F.array(span, F.regexp_replace(span, r"^[0-9]{1,3}[ .-]+(?=(?:[^0-9]*[0-9]){9})", ""))))
    )
    return F.transform(forms, lambda form: F.struct(plain.alias("before"), form.alias("span")))


def propose(spans: DataFrame) -> DataFrame:
    """Examples and open proposals, with the trees' features.

    ``label`` is 1 for accepted spans in their wider forms, 0 for wide matches that can't be of the
    kind, and null for those that could be and that the strict rules don't accept.  IP addresses
    have no wider form.  A secret assigned to its name is an example and an open proposal too.
    """
    kinds = F.when(F.col("pattern") == 5, F.array(F.lit(EMAIL))).when(F.col("pattern") == 6, F.array(F.lit(SECRET))).otherwise(F.array(F.lit(CARD), F.lit(PHONE)))
    span, before, digits = F.col("span"), F.col("before"), _digits(F.col("span"))
    wide = spans.filter((F.col("pattern") > 4) | ((F.col("pattern") == 4) & (F.length(digits) >= 7))).withColumn("kind", F.explode(kinds))
    kind = F.col("kind")
    strict = (
        F.when(kind == EMAIL, span.rlike(f"^(?:{STRICT[EMAIL]})$"))
        .when(kind == CARD, span.rlike(r"^[0-9](?:[ -]?[0-9])++$"))
        .otherwise(before.endswith("+"))
    )
    # A phone number is no IP address or card number, and no part of a longer word.
    other = is_valid(F.lit(IP), span) | is_valid(F.lit(CARD), span) | before.rlike(r"[\p{L}_]$")
    random = span.rlike("[A-Za-z]") & (F.regexp_count(span, F.lit("[0-9]+")) >= SECRET_DIGIT_GROUPS)
    accepted = F.when(kind == SECRET, random & before.rlike(ASSIGNED)).otherwise(strict & is_valid(kind, span))
    possible = (
        F.when(kind == EMAIL, span.rlike(ADDRESS))
        .when(kind == SECRET, random & before.rlike(SECRET_NAME))
        .otherwise(is_valid(kind, span) & ((kind == CARD) | ~other))
    )
    label = F.when(accepted, 1.0).when(~possible, 0.0)
    as_it_is, is_open = [F.struct("before", "span", x.alias("label")) for x in (label, F.lit(None).cast("double"))]
    examples = F.transform(rewritten(kind, before, span), lambda form: F.struct(form["before"].alias("before"), form["span"].alias("span"), F.lit(1.0).alias("label")))
    forms = F.when(accepted & (kind == SECRET), F.array(as_it_is, is_open)).when(accepted, examples).otherwise(F.array(as_it_is))
    wide = wide.select("row_id", "kind", "begin", "end", F.explode(forms).alias("form")).select("row_id", "kind", "begin", "end", "form.*")
    cue = F.coalesce(*[F.when(kind == i, before.rlike(words)) for i, words in enumerate(CUES)])
    features = {
        "f_digits": F.length(digits),
        "f_length": F.length(span),
        "f_groups": F.size(F.split(span, "[^0-9A-Za-z]+")),
        "f_dots": F.regexp_count(span, F.lit(r"\.")),
        "f_dashes": F.regexp_count(span, F.lit("-")),
        "f_spaces": F.regexp_count(span, F.lit(" ")),
        "f_brackets": F.regexp_count(span, F.lit(r"[(\[]")),
        "f_longest": F.array_max(F.transform(F.split(span, "[^0-9A-Za-z]+"), F.length)),
        "f_cue": cue,
        "f_word_before": before.rlike("[A-Za-z] ?$"),
        "f_kind": kind,
    }
    return wide.select("row_id", "kind", "begin", "end", "label", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in features.items()])


def _trees(examples: DataFrame) -> GBTClassificationModel | None:
    """Trees fitted to weighted examples, or None if these are all of one sort."""
    if examples.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(labelCol="label", weightCol="n", maxIter=20, maxDepth=4, seed=7).fit(examples)


def judge(proposals: DataFrame, folder: str, precision: float = PRECISION) -> DataFrame:
    """The open proposals that the trees accept: row_id, kind, begin, end.

    The trees learn on all examples; those with equal features count together, by their number.  The
    threshold of each kind comes from all examples too: each half of them, dealt by hash, is scored by trees that
    learnt on the rest.  Without examples of both sorts, none is added.  ``folder`` is new.
    """
    names = [c for c in proposals.columns if c.startswith("f_")]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    part = F.pmod(F.xxhash64("row_id", "begin", "kind"), F.lit(PARTS)).alias("part")
    counts = proposals.filter("label is not null").groupBy("kind", "label", *names, part).agg(F.count(F.lit(1)).cast("double").alias("n"))
    examples = assembler.transform(written(counts, folder))
    model = _trees(examples)
    if model is None:
        return proposals.select("row_id", "kind", "begin", "end").filter(F.lit(False))
    level = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    scores = []
    for i in range(PARTS):
        other = _trees(examples.filter(F.col("part") != i))
        if other is not None:
            by_level = other.transform(examples.filter(F.col("part") == i)).groupBy("kind", level.alias("level"))
            scores += by_level.agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("all")).collect()  # at most 101 levels of each kind
    reach = F.lit(False)
    for kind in range(len(KINDS)):
        own = [r for r in scores if r["kind"] == kind]
        for threshold in sorted({r["level"] for r in own}):
            above = [r for r in own if r["level"] >= threshold]
            if sum(r["good"] for r in above) >= precision * sum(r["all"] for r in above):
                reach = reach | ((F.col("kind") == kind) & (level >= threshold))
                break
    return model.transform(assembler.transform(proposals.filter("label is null"))).filter(reach).select("row_id", "kind", "begin", "end")


def find_personal_data(docs: DataFrame, folder: str) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the columns of ``docs`` but the text, ``base``, the spans of the strict patterns, and
    ``spans``, those and what the trees add: arrays of (kind, begin, end) in order, positions in
    code points, ends exclusive.  Columns of these two names in ``docs`` are replaced.  Added spans never
    overlap base ones.  A null or empty text has none.  ``folder`` is new and takes intermediate tables.
    """
    text = text_or_empty()
    found = F.concat(*[_matches(text, p, i) for i, p in enumerate((*STRICT, WIDE_NUMBER, WIDE_EMAIL, WIDE_SECRET))])
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "base", "spans")]
    scanned = written(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*rest).alias("row"), found.alias("found")), f"{folder}/scanned")
    spans = written(find_spans(scanned.select("row_id", "found")), f"{folder}/matches")
    base = spans.filter(F.col("pattern") < len(STRICT)).withColumnRenamed("pattern", "kind").filter(is_valid(F.col("kind"), F.col("span")))
    added = judge(written(propose(spans), f"{folder}/proposals"), f"{folder}/examples")
    every = base.select("row_id", "kind", "begin", "end", F.lit(False).alias("added")).unionByName(added.withColumn("added", F.lit(True)))
    order = Window.partitionBy("row_id").orderBy("begin", "end")
    base_end, base_begin = F.when(~F.col("added"), F.col("end")), F.when(~F.col("added"), F.col("begin"))
    clear = every.withColumns(
        {
            "last_end": F.coalesce(F.max(base_end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "next_begin": F.min(base_begin).over(order.rowsBetween(1, Window.unboundedFollowing)),
        }
    ).filter(~F.col("added") | ((F.col("last_end") <= F.col("begin")) & (F.coalesce(F.col("next_begin"), F.col("end")) >= F.col("end"))))
    lists = clear.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("kind", "begin", "end", "added"))).alias("all"))
    none = F.array().cast("array<struct<kind:int,begin:bigint,end:bigint,added:boolean>>")
    spans_of = F.coalesce(F.col("all"), none)

    def bare(s: Column) -> Column:
        return F.struct(*[s[c].alias(c) for c in ("kind", "begin", "end")])

    return scanned.select("row_id", "row").join(lists, "row_id", "left").select(
        "row.*", F.transform(F.filter(spans_of, lambda s: ~s["added"]), bare).alias("base"), F.transform(spans_of, bare).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind in square brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(state: Column, span: Column) -> Column:
        fresh = span["begin"] >= state["at"]
        kept = F.substring(text, (state["at"] + 1).cast("int"), (span["begin"] - state["at"]).cast("int"))
        return F.struct(
            F.when(fresh, span["end"]).otherwise(state["at"]).alias("at"),
            F.when(fresh, F.concat(state["out"], kept, F.element_at(names, span["kind"] + 1))).otherwise(state["out"]).alias("out"),
        )

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def _is_kind(kind: int, span: Column) -> Column:
    return span["kind"] == kind


def span_list(spans: Column) -> Column:
    """Spans as text: kind:begin:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["begin"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain cases' places, and all places."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    found = find_personal_data(docs, new_output_dir(spark, "personal_data"))
    counts = [F.size(F.filter("base", partial(_is_kind, i))).cast("bigint").alias(f"n_{k}") for i, k in enumerate(KINDS[: len(STRICT)])]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
