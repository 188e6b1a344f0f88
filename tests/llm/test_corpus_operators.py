"""Corpus operators against plain Python on small rows.  All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm.exact_dedup import create_index, deduplicate, deduplicate_in_batches, digest_documents
from canvass.llm.mixing import mix, schedule_area, schedule_position
from canvass.llm.near_dedup import link_texts
from canvass.llm.packing import pack, place_pieces, plan_windows
from canvass.llm.personal_data import find_personal_data, judge, redact, span_list
from canvass.llm.quality import fit_quality, score_quality
from canvass.llm.sharding import grouping_key, shard_by_bytes
from canvass.llm.token_files import read_token_files, write_token_files
from canvass.llm.tokens import UINT32, WordEncoder, count_tokens, piece_encoder, vocabulary
from canvass.llm.vectors import link_vectors
from canvass.plans.workspace import new_output_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, id string, class string"

BASE = " ".join(f"word{i % 37}x{i}" for i in range(120))

TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "One",
    "two words",
    BASE,
    BASE.upper(),
    BASE + " end",
    BASE.replace("word5x5 ", "other "),
    "É é 　 ideographic  spaces\n\n and <|endoftext|> </s> ▁ x",
    "mail a.b@example.com or +1 (505) 555-1941, card 4111 1111 1111 1111, host 10.0.0.255 and 300.1.1.1",
    "a@b.com_x@d.org 1.2.3.4.5.6.7.8 +12 4111111111111112",
    "long " * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, i, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def folder(spark):
    return new_output_dir(spark, "test")


def texts() -> list[str]:
    return [t or "" for t in TEXTS]


def ids_of(name: str) -> list[np.ndarray]:
    tokenizer = WordEncoder(vocabulary(name)).tokenizer
    return [np.array(e.ids, UINT32) for e in tokenizer.encode_batch(texts(), add_special_tokens=False)]


def test_schedule_position_inverts_the_schedule_area(spark):
    rows = spark.createDataFrame([([(0.0, 0.0), (0.5, 2.0), (1.0, 1.0)],)], "knots array<struct<progress:double,weight:double>>")
    (row,) = rows.select(
        schedule_area(F.col("knots")).alias("area"), *[schedule_position(F.col("knots"), F.lit(s)).alias(f"p{i}") for i, s in enumerate((0.0, 0.4, 1.0))]
    ).collect()
    assert row["area"] == pytest.approx(1.25)
    assert (row["p0"], row["p1"], row["p2"]) == pytest.approx((0.0, 0.5, 1.0))


def test_mix_reaches_capped_targets(spark):
    sizes = {"a": 10, "b": 1000, None: 500}
    rows = [(i, s, n // 10) for s, n in sizes.items() for i in range(len(str(s)) * 100, len(str(s)) * 100 + 10)]
    flat = lambda w: [(0.0, w), (1.0, w)]  # a constant weight
    schedules = spark.createDataFrame([("a", flat(5.0)), ("b", flat(2.0)), (None, flat(1.0))], "source string, knots array<struct<progress:double,weight:double>>")
    mixed = mix(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint"), schedules).toPandas()
    taken = mixed.groupby("source", dropna=False)["taken"].sum()
    assert taken["a"] == 30  # three times its size
    assert taken["b"] == pytest.approx((1510 - 30) * 2 / 3, abs=1)
    assert taken.sum() == pytest.approx(1510, abs=2)
    assert (mixed["taken"] <= 3 * mixed["size"]).all()


def test_token_counts_equal_the_library(docs):
    model = vocabulary("piece_bpe_32k.model")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, model, 4096).collect()}
    want = [len(x) for x in piece_encoder(model).encode(texts())]
    assert got == {i: (len(t.encode()), n, n > 4096) for i, (t, n) in enumerate(zip(texts(), want, strict=True))}


def test_token_files_round_trip(spark, docs, folder):
    write_token_files(docs, vocabulary("word_bpe_49k.json"), 2, folder)
    start = 0
    back = {r["doc_id"]: r for r in read_token_files(spark, folder).collect()}
    assert len(back) == len(TEXTS)
    for i, ids in enumerate(ids_of("word_bpe_49k.json")):
        assert back[i]["start"] == start and back[i]["n_tokens"] == len(ids) + 1
        assert np.frombuffer(back[i]["ids"], UINT32).tolist() == [*ids.tolist(), 2]
        start += len(ids) + 1


def test_packed_pieces_cover_every_token_once(docs, folder):
    pieces = pack(docs, vocabulary("byte_bpe_50k.json"), 1, folder, window=64).toPandas()
    for i, ids in enumerate(ids_of("byte_bpe_50k.json")):
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        assert np.concatenate([np.frombuffer(x, UINT32) for x in own["ids"]]).tolist() == [*ids.tolist(), 1]
        assert own["ids_crc32"].tolist() == [zlib.crc32(x) for x in own["ids"]]
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == (window["length"].cumsum() - window["length"]).tolist()
        assert window["length"].sum() <= 64


def test_sequences_follow_the_order_of_reading(spark, folder):
    rows = [(i % 700, 5000 - i, " ".join(["word"] * (i * 37 % 90)), "x", 1) for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, place bigint, text string, first string, position int").repartition(3)
    pieces = pack(docs, vocabulary("byte_bpe_50k.json"), 1, folder, window=64, position="place").toPandas()
    assert set(pieces["position"]) == {5000 - i for i in range(1400)}  # each of two readings has its own
    assert pieces[["position", "sequence_id"]].corr(method="spearman").iloc[0, 1] > 0.95
    for (_, total), own in pieces.groupby(["position", "doc_tokens"]):
        assert own.sort_values("start")["length"].cumsum().tolist()[-1] == total
    assert pieces["length"].sum() > 0.9 * 64 * pieces["sequence_id"].nunique()  # lengths count in steps of 8 of 64 tokens


def test_blocks_place_every_token_once():
    random = np.random.default_rng(3)
    for lengths in (np.array([1]), np.full(500, 64), np.full(501, 40), random.integers(1, 65, 3000)):
        placed = place_pieces(lengths, 64)
        assert np.array_equal(np.bincount(placed["piece"], placed["part"]), lengths)
        taken = np.zeros((placed["window"].max() + 1, 64), int)
        for window, offset, part in zip(placed["window"], placed["offset"], placed["part"], strict=True):
            taken[window, offset : offset + part] += 1
        assert taken.max() == 1 and (np.diff(taken, axis=1) <= 0).all()  # no overlaps, no gaps
        assert (placed["skip"] + placed["part"] <= lengths[placed["piece"]]).all()


def test_window_plan_uses_no_piece_twice():
    histogram = {1: 40, 3: 40, 4: 7, 2: 5}
    used = [(length, i) for length, first, n, _, _ in plan_windows(histogram, 4) for i in range(first, first + n)]
    assert len(used) == len(set(used)) > 80 and all(i < histogram[length] for length, i in used)
    assert plan_windows({}, 4) == []


def test_exact_duplicates_and_a_second_batch(spark, docs, folder):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts()):
        groups.setdefault(hashlib.sha256(t.translate(lower).encode()).hexdigest(), []).append(i)
    index = f"test_digests_{folder.rsplit('/', 1)[-1]}"
    create_index(spark, index, f"{folder}/index", buckets=4)
    digests = digest_documents(docs)
    want = {(i, d, max(g), len(g), i == max(g)) for d, g in groups.items() for i in g}
    assert {tuple(r) for r in deduplicate(digests, index, f"{folder}/first").collect()} == want
    assert {tuple(r) for r in deduplicate(digests, index, f"{folder}/again").collect()} == want
    assert {tuple(r) for r in deduplicate_in_batches(digests, f"{folder}/halves").collect()} == want
    assert spark.read.parquet(f"{folder}/halves/lower/groups").count() > 0
    later = digests.select((F.col("doc_id") + 100).alias("doc_id"), "digest")
    assert not any(r["kept"] for r in deduplicate(later, index, f"{folder}/later").collect())
    assert spark.table(index).count() == len(groups)


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 50 + 1).alias("size"), grouping_key(F.when(F.col("id") % 3 > 0, F.col("id")), F.col("id")).alias("sort_key"))
    for range_bytes in (1 << 30, 500):
        shards = shard_by_bytes(rows, 7, range_bytes=range_bytes).toPandas()
        assert len(shards) == 3000
        sizes = shards.groupby("shard")["size"].sum()
        assert len(sizes) == 7 and sizes.max() - sizes.min() <= 100
        for _, shard in shards.groupby("shard"):
            assert sorted(shard["slot"]) == list(range(len(shard)))


def test_near_duplicates_equal_brute_force(docs, folder):
    def shingles(text: str) -> frozenset:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [shingles(t) for t in texts()]
    part = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in link_texts(docs, folder).collect()}
    assert got == {i: (len(x), part[i], part[i] == i) for i, x in enumerate(sets)}
    assert part[9] == 6


def test_a_large_group_of_nearly_similar_texts(spark, folder):
    """400 made-up texts that differ from one another in a few words: some pairs are linked, most just miss it."""
    random = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        for at in random.integers(0, 120, i % 7):
            words[at] = f"x{random.integers(0, 10**9)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(117)} for _, t in rows]
    part = list(range(400))
    links = [(i, j) for i in range(400) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for i, j in links:
        if part[i] != part[j]:
            low, high = sorted((part[i], part[j]))
            part = [low if p == high else p for p in part]
    assert 1 < len(set(part)) < 400 and len(links) < 0.8 * 400 * 399 / 2
    got = {r["doc_id"]: r["component_id"] for r in link_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), folder, width=4).collect()}
    assert got == dict(enumerate(part))
    assert spark.read.parquet(f"{folder}/rest/pairs").count() < 4000


def test_personal_data_is_found_and_redacted(docs, folder):
    found = find_personal_data(docs, folder).join(docs.select("doc_id", "text"), "doc_id")
    rows = {r["doc_id"]: r for r in found.select("doc_id", span_list(F.col("base")).alias("base"), redact(F.col("text"), F.col("base")).alias("clean")).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[11]["clean"] == "mail [email] or [phone], card [card], host [ip] and 300.1.1.1"
    assert rows[12]["base"] == "email:0:7,email:7:15,ip:16:23,ip:24:31"
    assert rows[0]["base"] == rows[1]["base"] == ""


def test_personal_data_in_wider_forms_is_added(spark, folder):
    # Made-up people and numbers; a third of the phone numbers lack the plus sign, as many as have it.
    rows, want = [], {}
    for i in range(1200):
        phone, name = f"({200 + i % 700}) 555-{1000 + i * 7 % 9000}", f"name{i}"
        text, hidden = [
            (f"please call +1 {phone} today", None),
            (f"please call {phone} today", phone),
            (f"please write to {name}@host{i % 9}.org today", None),
            (f"please write to {name} [at] host{i % 9} [dot] org today", f"{name} [at] host{i % 9} [dot] org"),
            (f"order {10_000_000 + i * 7919} and key a{1_000_000_000 + i * 104_729} of {name} @ home. Then", None),
            (f"please call 1 {phone} today", f"1 {phone}"),
        ][i % 6]
        rows.append((i, text))
        if hidden:
            want[i] = hidden
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), folder).collect()
    added = {r["doc_id"]: [rows[r["doc_id"]][1][s["begin"] : s["end"]] for s in r["spans"] if s not in r["base"]] for r in found}
    assert sum(added[i] == [span] for i, span in want.items()) >= 0.98 * len(want)
    assert not any(spans for i, spans in added.items() if i not in want)


def test_secrets_are_added(spark, folder):
    # Made-up tokens and passwords; commit hashes and long words look alike but are none.
    rows, want = [], {}
    for i in range(1000):
        value = hashlib.sha1(str(i).encode()).hexdigest()
        text, secret = [
            (f'then token = "{value}" and so on', value),
            (f"password: {value[:20]}### and so on", value[:20]),
            (f"see commit {value} and so on", None),
            ("a token of Donaudampfschifffahrtsgesellschaft and so on", None),
            (f"the secret is {value}", value),
        ][i % 5]
        rows.append((i, text))
        want[i] = [secret] if secret else []
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), folder).collect()
    added = {r["doc_id"]: [rows[r["doc_id"]][1][s["begin"] : s["end"]] for s in r["spans"] if s["kind"] == 4] for r in found}
    # A run of digits inside a value can pass for a card number; such a plain case stays, and the value isn't added.
    clear = [r["doc_id"] for r in found if not r["base"]]
    assert len(clear) > 950 and [added[i] for i in clear] == [want[i] for i in clear]


def plain_spans(text: str) -> str:
    """The plain cases by the patterns as they are defined, one match after the other."""

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m[0]))


def test_every_example_counts_for_the_threshold(spark, folder):
    # 60,000 examples made up for the test; of those with the open proposal's features 97 percent are right.
    i = F.col("id")
    shown = F.when(i < 30_000, i % 100 >= 3).otherwise(False).cast("double")
    rows = spark.range(60_000).select(i.alias("row_id"), F.lit(2).alias("kind"), i.alias("begin"), (i + 9).alias("end"), shown.alias("label"), (i < 30_000).cast("double").alias("f_cue"))
    proposals = rows.unionByName(spark.sql("select 60000L row_id, 2 kind, 0L begin, 9L end, cast(null as double) label, 1D f_cue"))
    assert judge(proposals, f"{folder}/examples", precision=0.96).count() == 1
    assert spark.read.parquet(f"{folder}/examples").agg(F.sum("n")).first()[0] == 60_000


def test_plain_personal_data_equals_brute_force(spark, folder):
    random = np.random.default_rng(11)
    parts = ["a", "b.c", "@", "@", ".", ".", "-", " ", "+", "+1", "(", ")", "é", "😀", "_", "\n", "1", "25", "256", "0", "4111 1111", "4111-1111", "555", "1.2.3", "x@y.z"]
    rows = [(i, "".join(random.choice(parts, random.integers(1, 40)))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("base", F.lit("clashes"))
    got = {r["doc_id"]: r["found"] for r in find_personal_data(docs, folder).select("doc_id", span_list(F.col("base")).alias("found")).collect()}
    want = {i: plain_spans(text) for i, text in rows}
    assert all(any(kind in found for found in want.values()) for kind in ("email", "ip", "card", "phone"))
    assert got == want


def test_vector_links_equal_brute_force(spark, folder):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((300, 32))
    vectors[100:200] = vectors[:100] + 0.1 * random.standard_normal((100, 32))
    vectors[200:230] = vectors[0]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32, []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 0.95, folder).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = near.sum(axis=1) - 1
    assert sum(got[i]["n_links"] for i in range(300)) >= 0.98 * links.sum()
    assert all(got[i]["n_links"] <= links[i] for i in range(300))
    assert got[229]["component_id"] == 0 and not got[229]["kept"]
    assert all((got[1000 + i]["n_links"], got[1000 + i]["component_id"]) == (0, 1000 + i) for i in range(len(odd)))


def test_vectors_with_a_common_direction_are_linked(spark, folder):
    random = np.random.default_rng(3)
    own = random.standard_normal((400, 63))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    aside = random.standard_normal((400, 63))
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    turn = 1 - 0.045 / 0.19  # of the parts beside the common one, so that the cosine is 0.955
    own = np.vstack([own, turn * own + np.sqrt(1 - turn**2) * aside])
    vectors = np.hstack([np.full((800, 1), 0.9), np.sqrt(0.19) * own])
    links = (vectors @ vectors.T >= 0.95).sum() - 800
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    assert link_vectors(rows, 0.95, folder).agg(F.sum("n_links")).first()[0] >= 0.97 * links


def test_quality_is_learned_from_held_out_accuracy(spark, folder):
    # Made-up pages: bad ones shout or hold an invented insult.
    rows = []
    for i in range(1200):
        words = [f"w{(i * 7 + j * j) % 90}abc" for j in range(40)]
        kind = i % 6
        text = " ".join(words).upper() + "!!!" if kind == 0 else " ".join([*words, "grumblefoo"] if kind == 1 else words)
        rows.append((i, text, "en", f"s{i % 9}", kind))
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, terms int")
    labels = pages.filter("doc_id % 2 = 0 or doc_id % 12 = 1").select("doc_id", (F.col("terms") != 0).cast("int").alias("quality"), (F.col("terms") == 1).cast("int").alias("toxic"))
    scored = score_quality(pages, labels, folder).toPandas()
    unseen = scored[(scored["doc_id"] % 2 == 1) & (scored["doc_id"] % 12 != 1)]
    assert ((unseen["bad"] >= 0.5) == (unseen["terms"] <= 1)).mean() > 0.95


def test_quality_learns_from_every_page(spark, folder):
    pages = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("page"), F.when(F.col("id") % 3 == 0, "grumble")).alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    labels = pages.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    assert fit_quality(pages, labels, folder, rounds=1) is not None
    assert spark.read.parquet(f"{folder}/features").count() == 9000
    # Calibration starts from stored scores of the held-out pages, not from a plan with both models.
    scores, held = spark.read.parquet(f"{folder}/scores"), spark.read.parquet(f"{folder}/labels").filter("fold = 0")
    assert scores.columns == ["label", "scores"] and scores.count() == held.count() > 0


def test_quality_fits_leave_no_garbage_on_the_driver(spark, folder):
    def collections():
        beans = spark.sparkContext._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        return sum(bean.getCollectionCount() for bean in beans if "Old" in bean.getName() or "MarkSweep" in bean.getName())

    pages = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "buy now").otherwise("a calm page").alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"))
    labels = pages.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    before = collections()
    assert fit_quality(pages, labels, folder, rounds=0) is not None
    assert collections() - before >= 3  # one after each fit: words, metadata, calibration


def test_empty_tables_give_no_rows(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    index = f"test_empty_{folder.rsplit('/', 1)[-1]}"
    create_index(spark, index, f"{folder}/index", buckets=2)
    write_token_files(none, vocabulary("word_bpe_49k.json"), 2, f"{folder}/files")
    schedules = spark.createDataFrame([], "source string, knots array<struct<progress:double,weight:double>>")
    results = [
        mix(none, schedules),
        count_tokens(none, vocabulary("piece_bpe_32k.model"), 4096),
        read_token_files(spark, f"{folder}/files"),
        pack(none, vocabulary("byte_bpe_50k.json"), 1, f"{folder}/pack"),
        deduplicate(digest_documents(none), index, f"{folder}/exact"),
        shard_by_bytes(none.select("size", F.lit(1).cast("bigint").alias("sort_key")), 3),
        link_texts(none, f"{folder}/near"),
        find_personal_data(none, f"{folder}/personal"),
        link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), 0.95, f"{folder}/vectors"),
        score_quality(none, spark.createDataFrame([], "doc_id bigint, quality int, toxic int"), f"{folder}/quality"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
