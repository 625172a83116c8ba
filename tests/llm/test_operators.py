"""The text operators against brute force on small tables with odd rows.  All texts here are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwag.llm import language, mixing, nearest, packing, page_text, quality, sharding, simhash, token_counts, url_rules
from tailwag.llm.components import connected
from tailwag.llm.token_memo import TokenMemo, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _row_id string, size string"


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choices(["the", "and", "river", "stone", "walks", "under", "bright", "Water,", "mill.\n", "sea"], k=words))


@pytest.fixture(scope="module")
def rows():
    """Null and repeated ids, null, blank, short, equal, near-equal and very long texts; two names clash with the operators'."""
    draw = random.Random(3)
    texts = [None, "", " \t\n", "One", "one", "é ß 漢字 😀 <|endoftext|> x", "a  b \n\n c", "!!! ... 123"]
    texts += [prose(draw, draw.randint(5, 90)) for _ in range(40)]
    texts += [texts[20]] * 6 + [texts[21] + " end"] + [prose(draw, 30_000), "x" * 50_000]
    made = [(i, t, [None, "en", "de"][i % 3], [None, "b", "a", "é"][i % 4], "k", "s") for i, t in enumerate(texts)]
    return made + [(None, "no id", "en", "a", "k", "s"), (None, "no id", "en", "a", "k", "s"), made[15], made[15]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_union_of_sets(spark):
    draw = random.Random(1)
    edges = [(draw.randint(0, 150), draw.randint(0, 150)) for _ in range(110)] + [(200, i) for i in range(201, 260)]
    edges += [(i, i + 1) for i in range(300, 340)] + [(None, 5), (7, 7)]
    label = {n: n for e in edges for n in e if None not in e}
    for _ in range(60):
        for a, b in edges:
            if a is not None:
                label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {n: r for n, r in label.items() if n != r}


def test_token_counts_equal_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    want = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    got = token_counts.count_tokens(docs, limit=20).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert r.over_limit == (r.n_tokens > 20)
        if r.doc_id is not None:
            cut = texts[r.doc_id][:r.limit_chars]
            assert len(library.encode(cut, add_special_tokens=False).ids) <= 20
    assert token_counts.count_tokens(empty).count() == 0


def test_every_stored_prefix_is_exact(spark):
    from tokenizers import Tokenizer

    text = "It's the old MILL,  near\n\nthe sea: 1234 steps."
    library = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    counted = spark.createDataFrame([(text,)], "t string").select(token_counts.prefix_counts(F.col("t"), "word_bpe_49k.json").alias("c"))
    row = counted.select("c.*", token_counts.longest_prefix("c", 5).alias("cut"), token_counts.tokens_until("c", 12).alias("upto")).first()
    exact = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in row.prefix_chars]
    assert row.prefix_tokens == exact and row.n_tokens == exact[-1]
    assert row.cut == max(n for n, t in zip(row.prefix_chars, exact) if t <= 5)
    assert row.upto == max(t for n, t in zip(row.prefix_chars, exact) if n <= 12)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_prefixes_within_long_runs_are_exact(name):
    from tokenizers import Tokenizer

    vocabulary, draw = tokenizer_path(name).read_text(), random.Random(7)
    library, memo = Tokenizer.from_str(vocabulary), TokenMemo(vocabulary)
    runs = ["".join(draw.choices("漢字仮名交文章水山川", k=300)), "".join(draw.choices("walkingthesea", k=400)), "สวัสดีครับ" * 20, "x" * 500,
            " " * 200 + "a", "".join(draw.choices(["é", "E\u0301", "😀", "!", "7", "ab", "'s"], k=200))]
    for text in [*runs, "a <|endoftext|> b".join(runs)]:
        chars, tokens = memo.prefixes(text)
        assert tokens.tolist() == [len(library.encode(text[:n], add_special_tokens=False).ids) for n in chars]
        assert chars[-1] == len(text) and sorted(tokens) == tokens.tolist()
    assert all(np.diff(memo.prefixes(run)[0], prepend=0).max() < 20 for run in runs[:3])


def test_texts_without_spaces_are_cut_at_the_limit(spark):
    texts = spark.createDataFrame([(1, "漢字仮名交じり文" * 400), (2, "the sea " * 1500 + "<|endoftext|>")], "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.count_tokens(texts).collect()}
    assert got[1].over_limit and 800 < got[1].limit_chars < 3200
    assert got[2].over_limit and got[2].limit_chars == len("the sea " * 1024) - 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_count_like_whole_texts(name):
    from tokenizers import Tokenizer

    vocabulary, draw = tokenizer_path(name).read_text(), random.Random(4)
    library, memo = Tokenizer.from_str(vocabulary), TokenMemo(vocabulary, limit=300)
    parts = ["a", "Ab", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "!", "<|endoftext|>", "É", "Σ", "23", "'s", "é", "漢", "😀"]
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(0, 20)))
        assert sum(memo.counts(text)[1]) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_packing_keeps_every_id_once(docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    got = packing.pack(docs, capacity=64).toPandas()
    want = Counter()
    for r in rows:
        ids = np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4")
        want.update((r[0] if r[0] is not None else -1, s, len(ids[s:s + 64]), ids[s:s + 64].tobytes(), len(ids))
                    for s in range(0, len(ids), 64))
    got["doc_id"] = got.doc_id.fillna(-1).astype(int)
    assert Counter(zip(got.doc_id, got.start, got.length, map(bytes, got.ids), got.doc_tokens)) == want
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert packing.pack(empty).count() == 0


def test_windows_are_filled_as_well_as_possible():
    draw = random.Random(5)
    for _ in range(200):
        lengths = [draw.randint(1, 40) for _ in range(draw.randint(1, 9))]
        taken = packing.fullest(np.bincount(lengths, minlength=41), 40)
        assert all(lengths.count(n) >= k for n, k in taken.items()) and max(lengths) in taken
        sums = {max(lengths)}
        for n in sorted(lengths)[:-1]:
            sums |= {s + n for s in sums}
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= 40)


def test_mix_meets_targets(docs, rows, empty):
    plan = mixing.plan_mix(docs).toPandas()
    assert sorted(plan["size"]) == sorted(len(WORD.findall(r[1] or "")) for r in rows)
    for _, own in plan.groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs((own.copies * own["size"]).sum() - own.target.iloc[0]) <= own["size"].max()
    assert plan.copies.max() <= 2 and mixing.plan_mix(empty).count() == 0
    again = mixing.plan_mix(docs.repartition(2)).toPandas()
    key = ["doc_id", "size", "copies"]
    assert Counter(map(str, plan[key].values.tolist())) == Counter(map(str, again[key].values.tolist()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()


def test_targets_share_what_small_sources_cannot_take():
    assert mixing.shared_targets([100, 1000, 0], [5, 2, 1], 1650, 2) == [200, 1450, 0]
    assert mixing.shared_targets([], [], 0, 2) == []


def test_shards_are_fixed_by_id_and_gapless(docs, rows, empty):
    plan = sharding.plan_shards(docs, shards=4, bucket_bytes=20_000).toPandas()
    assert Counter(plan.text_crc32) == Counter(zlib.crc32((r[1] or "").encode()) for r in rows)
    assert plan.bucket.nunique() > 1
    for _, shard in plan.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert ((plan.grown_shard == plan.shard) | (plan.grown_shard == 4)).all()
    assert plan[plan.doc_id == 15].shard.nunique() == 1 and sharding.plan_shards(empty).count() == 0


def test_a_hot_id_is_spread_over_buckets(spark):
    hot = spark.range(900).selectExpr("if(id < 600, 1, id) as doc_id", "cast(id as string) as text")
    placed = sharding.plan_shards(hot, shards=4, bucket_rows=100).toPandas()
    assert len(placed) == 900 and placed.groupby("doc_id").shard.nunique().max() == 1
    assert placed.groupby(["shard", "bucket"]).size().max() < 200
    assert all(sorted(p.slot) == list(range(len(p))) for _, p in placed.groupby("shard"))


def test_shards_are_written_whole(spark, docs, rows, tmp_path):
    path = f"{tmp_path}/shards"
    sharding.write_shards(docs, path, shards=3)
    assert Counter(r.row.text for r in spark.read.parquet(path).collect()) == Counter(r[1] for r in rows)


def test_nearest_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(300, 12)), 1).tolist()  # rounded, so that scores tie
    made = [(i, v, "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (None, vectors[0], "x")]
    got = nearest.nearest(spark.createDataFrame(made, "vec_id long, embedding array<float>, score string"), F.col("vec_id") % 20 == 0, k=7, block=6)
    whole = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert nearest.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_simhash_groups_equal_brute_force(docs, rows, empty):
    from xxhash import xxh64_intdigest

    prints = []
    for r in rows:
        words = WORD.findall((r[1] or "").translate({i: i + 32 for i in range(65, 91)}))
        hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(rows)))
    for _ in range(8):
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    least = {g: min((r[0] for r, l in zip(rows, label) if l == g and r[0] is not None), default=None) for g in set(label)}
    want = Counter((r[0], p - (p >> 63 << 64), least[l]) for r, p, l in zip(rows, prints, label))
    assert Counter((r.doc_id, r.fp, r.component_id) for r in simhash.near_groups(docs).collect()) == want
    assert simhash.keep_one(docs).count() == len(set(label)) and simhash.near_groups(empty).count() == 0


@pytest.mark.parametrize("crowd", [8, 4096])
def test_near_links_miss_no_pair(spark, crowd):
    draw = random.Random(9)
    points = {draw.getrandbits(64) for _ in range(60)}
    for base in list(points)[:12]:
        points |= {base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for _ in range(12)}
    points = sorted(p - (p >> 63 << 64) for p in points)
    links = connected(simhash.near_links(spark.createDataFrame([(p,) for p in points], "fp long"), crowd=crowd), "a", "b")
    root = {r.node: r.root for r in links.collect()}
    bits = np.array(points, np.int64).view(np.uint64)
    near = np.argwhere(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4)
    assert all(root.get(points[a], points[a]) == root.get(points[b], points[b]) for a, b in near)
    groups = simhash.merge(np.arange(len(points)), near[:, 0], near[:, 1])
    assert len(set(groups)) == len({root.get(p, p) for p in points})


def test_quality_counts_and_verdicts(docs, rows, empty):
    got = quality.judge_quality(docs).collect()
    want = []
    for r in rows:
        words, text = WORD.findall(r[1] or ""), r[1] or ""
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want.append((r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
                     len(words) < 10 or 100 * len(inside) > 20 * len(words)))
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == Counter(want)
    assert not any(r.kept and r.base_failed for r in got) and quality.judge_quality(empty).count() == 0


def test_gram_model_is_a_distribution_and_rejects_noise(spark):
    draw = random.Random(6)
    good = [(i, prose(draw, 120), "en", "s", "k", "s") for i in range(150)]
    noise = [(1000, " ".join("".join(draw.choices("qxzjkvwy#", k=6)) for _ in range(120)), "en", "s", "k", "s")]
    texts = spark.createDataFrame(good + noise, SCHEMA)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(texts).collect() if not r.base_failed}
    assert kept[1000] is False and sum(kept.values()) >= 0.95 * (len(kept) - 1)
    model = quality.kneser_ney(quality.count_grams(texts.where("doc_id < 1000")))
    for context in (b"the", b"ive", b"er "):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint32)
        assert np.exp(model.log_probability(codes)).sum() == pytest.approx(1, abs=0.05)


def test_marks_and_lists_are_no_prose(spark):
    """Made-up junk that is frequent enough for the model to know it: marks tied to each word, and rare words in a list."""
    draw = random.Random(12)
    marked = lambda text: " ".join(w + draw.choice(["$$$", "&&&", "%%%"]) for w in text.split())
    rare = lambda: " | ".join("".join(draw.choices("abdefghilmnoprstu", k=7)) for _ in range(150))
    made = ([(i, prose(draw, 200)) for i in range(300)] + [(1000 + i, marked(prose(draw, 200))) for i in range(10)] + [(2000 + i, rare()) for i in range(10)])
    texts = spark.createDataFrame([(i, text, "en", "s", "k", "s") for i, text in made], SCHEMA)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(texts).collect() if not r.base_failed}
    assert sum(k for i, k in kept.items() if i < 1000) >= 0.95 * sum(i < 1000 for i in kept)
    assert sum(i >= 1000 for i in kept) == 20 and not any(k for i, k in kept.items() if i >= 1000)


def test_languages_of_held_out_texts(spark, docs, empty):
    draw = random.Random(8)
    speech = {"en": ["the", "with", "through", "should", "house"], "de": ["der", "nicht", "schön", "über", "zwischen"],
              "fr": ["le", "être", "beaucoup", "où", "français"], "es": ["el", "niño", "está", "mucho", "señor"]}
    made = [(i, " ".join(draw.choices(speech[l], k=12)), l) for i, l in enumerate(list(speech) * 40)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id % 4 != 2 or doc_id > 100"))
    found = table.select("lang", language.language_of(F.col("text"), model).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.98 * len(found) and all(0 <= r.f.score <= 1 for r in found)
    odd = docs.select("text", language.language_of(F.col("text"), model).alias("f")).collect()
    assert all((r.f.lang == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    nothing = language.train(empty)
    assert docs.select(language.language_of(F.col("text"), nothing)["lang"].alias("l")).distinct().collect()[0][0] == "und"


def test_a_language_with_many_copies_is_learnt_from_all_its_texts(spark):
    draw = random.Random(2)
    notes = [(" ".join(draw.choices(["der", "nicht", "schön", "über", "zwischen"], k=12)), "de") for _ in range(20)]
    plain = [(" ".join(draw.choices(["the", "with", "through", "should", "house"], k=12)), "en") for _ in range(20)]
    table = spark.createDataFrame(notes + plain + [("nicht über der", "de")] * 5000, "text string, lang string")
    assert language.train(table, per_language=21).langs == ["de", "en"]


def test_language_stage_keeps_unlabelled_texts_and_mends_labels(spark):
    import corpus_pipeline

    draw = random.Random(8)
    speech = {"en": ["the", "with", "through", "should", "house"], "de": ["der", "nicht", "schön", "über", "zwischen"]}
    made = [(i, " ".join(draw.choices(speech[l], k=40)), l) for i, l in enumerate(["en", "de"] * 60)]
    wrong = [(900, made[0][1] + " the house", "de"), (901, made[1][1] + " der", None), (902, "12 34", "en"), (903, None, "en")]
    table = spark.createDataFrame(made + wrong, "doc_id long, text string, lang string")
    named = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, table, "").collect()}
    assert named == {i: l for i, _, l in made} | {900: "en", 901: "de"}
    bare = table.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, bare, "").collect()
    assert {r.doc_id for r in kept} == set(named) and {r.lang for r in kept} == {None}


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var x="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="ad">Buy now</div><article><header><h1>A &amp; B</h1></header><p>First <b>bo</b>ld\n line.<br>Next<p>Short.</p>
      <div class="comments"><p>Me too, said a reader</p></div><form>Mail</form></article><aside>More</aside><footer>&copy; us</footer><"""
    tree = page_text.train_tree(spark)
    table = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    got = [r[0] for r in table.select(page_text.main_text(F.col("html"), tree)).collect()]
    assert got == ["A & B First bold line. Next Short.", "", "", ""]
    held_out = [(f, t.startswith("main")) for p in page_text.sample_pages(30, seed=99) for t, f in page_text.text_blocks(p)]
    assert np.mean([page_text.is_main(tree, f) == main for f, main in held_out]) > 0.93


def test_names_that_mark_parts_of_a_page(spark):
    tree = page_text.train_tree(spark)
    text = lambda page: " ".join(t for t, f in page_text.text_blocks(page) if page_text.is_main(tree, f))
    story = "<p>" + "The mill stands by the river. " * 8 + "</p>"
    want = ("The mill stands by the river. " * 8).strip()
    article = f"<article class='post share'>{story}<p class='ad'>Buy a boat now<p>It still turns.</article>"
    comments = "<div class='comments'><article class='comment'><p>Me too, said a reader of this page.</p></article></div>"
    for opened in ("<body class='single no-sidebar'>", "<body class='sidebar'>", "<body><div class='content has-sidebar'>", "<body><div class='sidebar-right'>"):
        assert text(f"{opened}{article}{comments}") == f"{want} It still turns.", opened
    listed = f"<article>{story}<ul><li class='promo'>Buy boats<li>Wheel</li></p></ul><h2 class='related'>More mills</h2></article>"
    assert text(listed) == f"{want} Wheel"


def test_url_rules_and_aliases(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/"), ("block", "net/es/"), ("allow", "ok.net/es/")]
    urls = ["http://A.bad.com/x/1?q=/", "https://bad.com/y", "http://notbad.com/x/", "http://s.net/es/1", "http://ok.net/es/2", "nothing", None,
            "http://alias.org/1", "http://alias.org/2#f", "http://mixed.org/", "http://bad.com?x/", "http://alias.org/1"]
    pages = spark.createDataFrame([(i, u, None, "own") for i, u in enumerate(urls)], "page_id long, url string, html string, fate string")
    links = [("http://alias.org/1", "http://s.net/es/1"), ("http://alias.org/2", "http://alias.org/1#top"), ("http://mixed.org/", "http://s.net/es/9"),
             ("http://ok.net/es/2", "http://mixed.org/"), (None, "http://x.org/")]
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, spark.createDataFrame(links, "url string, target string")).collect()}
    assert got[0] == ("a.bad.com", "/x/1", "bad.com/x/", "block") and got[1][2:] == ("com/", "allow") and got[2][2:] == ("com/", "allow")
    assert got[3][2:] == ("net/es/", "block") and got[4][2:] == ("ok.net/es/", "allow")
    assert got[5] == got[6] == ("", "", None, "allow") and got[10][:2] == ("bad.com", "")
    assert got[7][3] == got[8][3] == got[11][3] == "block" and got[9][3] == "allow"
    html = """<link href="http://s.net/es/1?a=1&amp;b=2" rel='canonical'><meta http-equiv=refresh content="0; url=http://t.org/">"""
    found = url_rules.page_links(spark.createDataFrame([("http://p.org/", html)], "url string, html string")).collect()
    assert {r.target for r in found} == {"http://s.net/es/1?a=1&b=2", "http://t.org/"}


def test_relative_links_are_followed(spark):
    link = "<link rel=canonical href='{}'>".format
    made = [("/es/neu", "http://a.net/es/neu"), ("//b.net/es/1", "http://b.net/es/1"), ("x?u=http://c.org/", "http://a.net/old/x?u=http://c.org/"),
            ("../es/./1", "http://a.net/es/1"), ("?p=2", "http://a.net/old/page?p=2"), ("https://d.org/", "https://d.org/"), ("mailto:me", None)]
    pages = spark.createDataFrame([("http://a.net/old/page?q=1#f", link(t)) for t, _ in made], "url string, html string")
    assert sorted(r.target for r in url_rules.page_links(pages).collect()) == sorted(want for _, want in made if want)
    based = spark.createDataFrame([("http://a.net/old", "<base href='/es/'>" + link("neu")), ("http://a.net", link("neu"))], "url string, html string")
    assert {r.target for r in url_rules.page_links(based).collect()} == {"http://a.net/es/neu", "http://a.net/neu"}
    moved = spark.createDataFrame([(1, "http://a.net/old", "<meta http-equiv=refresh content='0;url=/es/neu'>")], "page_id long, url string, html string")
    assert url_rules.judge_urls(moved, [("block", "net/es/")]).first().verdict == "block"


def test_pipeline_keeps_columns(spark, docs, tmp_path):
    import corpus_pipeline

    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert number == 4 or docs.columns == columns
    assert docs.count() > 0
