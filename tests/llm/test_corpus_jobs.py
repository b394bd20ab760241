"""The corpus operators against brute force and round trips, on small rows with odd ones among them."""

import hashlib
import io
import json
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beepframe.llm import (
    common,
    fingerprint,
    mixing,
    near_copies,
    nearest,
    packing,
    personal_data,
    token_files,
    tokens,
    toxicity,
    warc,
    wrappers,
)
from beepframe.llm.components import components
from beepframe.session import work_dir

DOCS = "doc_id long, text string, source string, key string, place string, band string"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


# Invented texts: empty, null, blank, repeated, very long, and characters beyond 16 bits.
TEXTS = [
    words(1, 300), words(1, 300), words(2, 40), "", None, "  \n\t ", "one", "two words", "It's 12.5% naïve, İstanbul ΣΑΣ ß!",
    "a  b \n c\n\nd", "🙂 👍🏽 日本語 \x85 x", words(3, 30_000), words(4, 1100), "x" * 5000, "<|endoftext|> is text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, [None, "b", "a", "é"][i % 4], "k", "p", "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "a", "k", "p", "b")], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    enc = tokens.WordEncoder(path(name), most_words=50)
    for text in [*TEXTS, "a\tb ", "a\tb\tc\n\n\nd", "a\xa0b  c", " a\tb", "a b\nc\td"]:
        plain = enc.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(enc.encode(text or ""), enc.dtype).tolist() == plain


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_are_encoded_like_single_ones(name, monkeypatch):
    monkeypatch.setattr(tokens, "TEXT_BYTES", 2000)
    enc, r = tokens.WordEncoder(path(name), most_words=50), random.Random(6)
    parts = ["a", "It's", "12.5", "é,", "日", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\x85", " " * 250]
    # Invented texts: every mix of white space, very long blanks, and the characters that stand for hidden blanks.
    texts = [t or "" for t in TEXTS] + ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(3000)]
    texts += ["a\ufdd0b  c", "\ufdd1", "a" + " " * 2_000_000 + "b"]
    for text, ids in zip(texts, enc.encode_all(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, enc.dtype).tolist() == enc.tokenizer.encode(text, add_special_tokens=False).ids
    assert list(enc.encode_all(pa.array([], pa.string()))) == []


def test_words_of_many_texts_are_merged_in_one_pass():
    enc, calls = tokens.WordEncoder(path("byte_bpe_50k.json")), []
    merge = enc.merge
    enc.merge = lambda raw: calls.append(raw) or merge(raw)
    texts = [words(seed, 500) for seed in range(20)]
    assert len(list(enc.encode_all(pa.array(texts)))) == len(calls) == 20  # the texts' first words alone


def test_token_files_round_trip(spark, docs, none):
    tokenizer, folder = path("word_bpe_49k.json"), work_dir(spark, "round-trip")
    rows = token_files.read_token_files(spark, folder, token_files.write_token_files(docs, folder, tokenizer, 2)).collect()
    enc, start = tokens.WordEncoder(tokenizer), 0
    texts = {i * 3: t for i, t in enumerate(TEXTS)} | {None: "no id"}
    rows.sort(key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, *(i * 3 for i in range(len(TEXTS)))]
    for r in rows:
        ids = enc.tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids)) and np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert token_files.write_token_files(none, work_dir(spark, "empty"), tokenizer, 2) == []


def test_packing_keeps_every_token_once(docs, none):
    tokenizer = path("byte_bpe_50k.json")
    rows = packing.pack(docs, tokenizer).collect()
    enc = tokens.WordEncoder(tokenizer)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i * 3), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == enc.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill[r["sequence_id"]]
        fill[r["sequence_id"]] += r["length"]
    assert sorted(fill.values())[1:] == [1024] * (len(fill) - 1)
    assert packing.pack(none, tokenizer).count() == 0


def test_hilbert_neighbours_touch():
    side = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_key(side, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(side[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_running_total_over_ties(spark):
    df = spark.createDataFrame([(i % 5, i, i % 3) for i in range(200)], "k long, i long, v long")
    got = common.running_total(df, ["k", "i"], "v", "before").orderBy("k", "i").collect()
    total = 0
    for r in got:
        assert r["before"] == total
        total += r["v"]


def test_targets_are_capped_and_reshared():
    targets = mixing.share_targets([10, 1000, 0, 100], [5, 2, 1, 5])
    assert targets[0] == 30 and targets[2] == 0 and sum(targets) == pytest.approx(1110)
    assert mixing.share_targets([], []) == []


def test_mix_meets_targets(docs, none):
    rows = mixing.mix(docs).collect()
    by = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by.setdefault((r["source_size"], r["target"]), []).append(r)
    for (size, target), own in by.items():
        assert sum(r["size"] for r in own) == size and abs(sum(r["taken"] for r in own) - target) <= 1
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(5)).collect(), key=str)
    assert mixing.mix(none).count() == 0
    assert mixing.repeat_mixed(docs).columns == docs.columns


def test_warc_round_trip(spark):
    html = "<p>" + "x" * 200
    pages = [(5, "http://a/", html), (2, "http://b/ é", html), (9, None, html), (1, "http://c", "short"), (3, "http://d", "short"), (4, "u", None), (None, "u", html)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc.read_archives(spark, warc.write_archives(df, work_dir(spark, "warc"))).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {5: 2, 2: None, 9: 2, 1: None, 3: None, 4: None, None: 2}
    for i, _, text in pages:
        payload = (text or "").encode()
        assert rows[i]["payload_digest"] == hashlib.sha256(payload).hexdigest() and rows[i]["payload_bytes"] == len(payload)
        assert rows[i]["payload"] == (None if rows[i]["refers_to"] else payload)
    assert warc.read_archives(spark, warc.write_archives(df.limit(0), work_dir(spark, "warc"))).count() == 0


def test_warc_damage_is_found():
    good = warc.record_bytes(1, "http://a", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    wrong = good.replace(b"payload\r\n", b"pAyload\r\n")  # made-up damage
    assert [r["payload"] for r in warc.read_records(io.BytesIO(warc._member(good) * 2))] == [b"payload"] * 2
    for bad in (warc._member(wrong), warc._member(good)[:-9]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_nearest_equals_brute_force(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((400, 16)).astype(np.float32)
    x[50:90] = x[50]  # a common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, x[0].tolist()), (1080, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for row in nearest.nearest(df, df.where("vec_id % 20 = 0")).collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    full = x.astype(float)
    for q in range(0, 400, 20):
        s = (full * full[q]).sum(1)
        want = [i for i in np.lexsort([np.arange(400), -s]) if i != q][:20]
        own = sorted(got.pop(q))
        assert [v for _, v, _ in own] == want and np.allclose([c for *_, c in own], s[want])
    assert not got
    assert nearest.nearest(df.limit(0), df.limit(0)).count() == 0
    twice = df.where("vec_id = 20").union(df.where("vec_id = 20"))
    assert [r["vec_id"] for r in nearest.nearest(df, twice).orderBy("rank").collect()] == [i for i in np.lexsort([np.arange(400), -(full * full[20]).sum(1)]) if i != 20][:20]


def test_fingerprints(docs, none):
    rows = {r["doc_id"]: r for r in fingerprint.compare_with_edits(docs).collect()}
    order = sorted([*((i * 3, t or "") for i, t in enumerate(TEXTS)), (-1, "no id")], reverse=True)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        r = rows[None if i == -1 else i]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        shared = next((k for k, (a, b) in enumerate(zip(text, edited)) if a != b), min(len(text), len(edited)))
        assert r["shared_start"] == shared
    assert rows[0]["fingerprint"] == rows[3]["fingerprint"] != rows[6]["fingerprint"]
    assert rows[3]["near_next"] == 1.0 and rows[6]["near_next"] < 0.1 < rows[6]["near_edited"]
    assert fingerprint.compare_with_edits(none).count() == 0


def test_components_of_a_long_chain(spark):
    ids = list(range(1, 60))
    random.Random(2).shuffle(ids)
    links = [*zip(ids, ids[1:]), (100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in ids} | {100: 100, 101: 100}


def test_near_copies_equal_brute_force(spark, none):
    r, base, texts = random.Random(5), words(9, 120).split(), ["", None, "a b", "A  b", "c"]
    for _ in range(60):  # edited copies of one text, near and far
        copy = list(base)
        for _ in range(r.randint(0, 9)):
            copy[r.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    rows = {x["doc_id"]: x for x in near_copies.near_copies(df).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == label
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_copies.near_copies(none).count() == 0
    assert near_copies.keep_one_of_each(df).count() == len(set(label))


def test_estimates_follow_similarity():
    a = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64))
    one, two = (np.frombuffer(near_copies.packed_bits(near_copies.minima(s)), np.uint8) for s in (a[:2000], a[200:2200]))
    assert abs(near_copies.estimate(one, two[None, :])[0] - 1800 / 2200) < 0.12


# Invented contact data.
PERSONAL = [
    "mail a.b@x.co.uk or _c@d.e.f, ip 10.0.0.255 and 1.2.3.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +49 (30) 123-4567. now", "🙂 é +1 202 555 0143", "", None,
    "9" * 30_000 + " " + "a." * 20_000 + "@", "+" + " " * 3000 + "1",
]


def test_personal_data_equals_plain_matching(spark, none):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, found):
        d = re.sub("[^0-9]", "", found)
        luhn = sum(int(c) * 2 // 10 + int(c) * 2 % 10 if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")), "card": 12 <= len(d) <= 19 and luhn, "phone": 9 <= len(d) <= 15}[kind]

    df = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        text = PERSONAL[r["doc_id"]] or ""
        found = sorted((m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns.items()) if len(text) < 9000 for m in re.finditer(p, text) if right(kind, m[0]))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(r["spans"].split(","))
    assert personal_data.find_personal_data(none).count() == 0
    masked = [r["text"] for r in personal_data.mask_personal_data(df).orderBy("doc_id").collect()]
    assert masked[0].startswith("mail <EMAIL> or <EMAIL>, ip <IP> and 1.2.3.256") and masked[2] == "🙂 é <PHONE>" and masked[4] is None


def test_texts_full_of_numbers_and_addresses_take_seconds(spark):
    """Made-up lists, whose spans must not be gathered by copying all earlier ones."""
    texts = [" x ".join(str(10 + i % 90) for i in range(100_000)), " ".join(["1.2.3.4"] * 20_000), " ".join(["a@b.cc"] * 20_000)]
    start = time.monotonic()
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["n_email"], r["n_ip"]) for r in sorted(rows)] == [(0, 0), (0, 20_000), (20_000, 0)]
    assert {r["doc_id"]: r["spans"] for r in rows}[1].endswith("ip:159992:159999")
    assert time.monotonic() - start < 40


def test_reliability_separates_good_labelers():
    counts = [(0, (1, 1, 1, 1), 50), (0, (0, -1, 0, 0), 80), (0, (0, 1, 1, 1), 5), (0, (0, 0, 0, 1), 9)]
    belief = personal_data.estimate_reliability(counts)
    assert belief[0] > 0.95 and belief[1] < 0.05 and belief[2] > belief[3]


def test_term_automaton():
    a = toxicity.TermAutomaton(["moron", "scum"], ["low"])
    assert [a.read(w) for w in ("moron", "morn", "morron", "m0ron", "moran", "marun", "scum", "scun", "lowest", "owl", "")] == [3, 1, 1, 1, 1, 0, 3, 0, 2, 0, 0]


def test_disguised_words_are_hits():
    a = toxicity.TermAutomaton(["moron", "stupid", "asshole"], [])
    hits = {t: toxicity.find_hits(t, a, {})[1:4] for t in ("you m0ron", "St0p1d", "a$$hole", "$tupid!", "moron2 moron!moron", "m4r5n", "100 b00ks")}
    assert list(hits.values()) == [(0, 0, 1), (0, 0, 1), (0, 0, 1), (0, 0, 1), (3, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_disguised_words_raise_the_score(spark):
    # Made-up documents: half of them abuse, in two forms of a word.
    rows = [(i, f"{'you ' + ('idiot', 'idiots')[i // 2 % 2] if i % 2 else 'dear friend'} {words(i, 30)}", i % 2) for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    new = [(i, f"{t} {words(90, 30)}") for i, t in enumerate(["you idiot", "you 1d1ot", "you idi0ts", "you idoit idiqt", "dear friend"])]
    got = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [got[i] >= 0.5 for i in range(5)] == [True, True, True, True, False]


def test_words_under_a_stem_match_when_misspelled():
    terms, stems = toxicity.choose_terms({s: 10 for s in ("idi", "idio", "idiot")} | {"idiot ": 6, "idiots": 4, "idiots ": 4}, {}, 20, 20)
    a = toxicity.TermAutomaton(terms, stems)
    assert stems == ["idiot"] and [a.read(w) for w in ("idiot", "idiotic", "idoots", "ibiot", "iddiot")] == [3, 2, 1, 1, 1]


def test_quotation_is_told_from_abuse():
    text = 'He said "you idiot" to me. You idiot!'
    places = [m.span() for m in re.finditer("idiot", text)]
    assert [toxicity.quoted(text, *p) for p in places] == [True, False]


def test_toxicity_without_examples(spark, docs, none):
    labels = spark.createDataFrame([(0, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).where("score >= 0.5").count() == 0
    assert toxicity.score(none, toxicity.train(none, labels.limit(0))).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = common.read_table(spark, root, "labels").where(toxicity.held_out(F.col("doc_id")))
    found = toxicity.toxicity_scores(spark, root).join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95


def test_main_text_of_other_templates(spark):
    def page(i):  # made-up pages with a div template
        return (
            f'<html><body><div class="top-nav"><a href=/>Home</a></div><div class="content"><h1>Title {i}</h1><p>Caf&eacute; {i}<br>  two &lt;b&gt;</p>'
            f'<p>By the editors</p><form><p>Search</p></form><ul><li>item {i}<li>last {i}</ul></div><div id="comments-{i}"><p>Nice {i}</p></div><script>"</p>"</script></body>'
        )

    rows = [(i, f"http://h.example/{i}", page(i)) for i in range(5)] + [(9, None, None), (10, "x", "plain &amp; text"), (11, "http://e/", "<script>never closed <p>x")]
    pages_ = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(40)  # most partitions are empty
    got = {r["page_id"]: r["text"] for r in wrappers.main_text(pages_).collect()}
    assert wrappers.main_text(pages_.limit(0)).count() == 0
    # What the pages share within the region that changes is article text too.
    assert got[3] == "Title 3\nCafé 3 two <b>\nBy the editors\nitem 3\nlast 3" and got[9] == got[11] == "" and got[10] == "plain & text"


def test_tags_in_scripts_hide_nothing_else():
    page = "<p>a</p><script>for(i=0;i<n;i++)f(i);</script><p>b</p><STYLE>x<y</Style ><p>c</p><script>if(a<b)</scripts></script>d"
    assert [text for _, text in wrappers.read_page(page)[1]] == ["a", "b", "c", "d"]


def texts_of(*pages):
    """The texts of made-up pages of one host."""
    whole, *rest = (wrappers.fold(wrappers.read_page(p)[0]) for p in pages)
    for p in rest:
        whole = wrappers.align(whole, p)
    return [wrappers.extract(p, wrappers.rules(whole)) for p in pages]


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><nav>n</nav><p>text</p></body>',
    '<body><article class="post comments-open"><p>text</p><div class="comments"><p>c</p></div></article></body>',
    '<body><div class="content-sidebar-wrap"><main><p>text</p></main><div class="sidebar"><p>s</p></div></div></body>',
    '<body><div class="content-sidebar-wrap"><article><p>text</p></article><div class="sidebar"><p>s</p></div></div></body>',
    '<body><div class="post"><div class="has-sidebar"><article><p>text</p></article></div></div></body>',
    '<body><div class="post"><p>text</p></div><div class="comments"><article class="comment"><p>a longer comment</p></article></div></body>',
    '<body><form><div><article><p>text</p></article></div></form></body>',
    '<body><article><p>text</p></article><div class="comments"><article><p>a longer comment</p></article></div></body>',
])
def test_main_elements_are_never_aside(page):
    assert texts_of(page) == ["text"]


def test_each_page_has_its_own_main_element():
    pages = ["<body><p>top</p><article><p>one</p></article>", "<body><div><p>two</p></div>", '<body><div class="post-meta"><p>by x</p></div><div><p>a long text</p></div>']
    assert texts_of(*pages) == ["one", "two", "by x\na long text"]


def test_text_that_articles_share_is_kept():
    assert texts_of(*(f"<body><article><h2>Ingredients</h2><p>{i}</p></article>" for i in range(4))) == [f"Ingredients\n{i}" for i in range(4)]


def test_wrapper_has_optional_and_repeated_groups():
    pages = ["<article><h1>a</h1><p>x<p>y</article>", "<article><h1>a</h1><aside><p>n</aside><p>z</article>"]
    first, second = (wrappers.fold(wrappers.read_page(p)[0]) for p in pages)
    assert wrappers.expression(wrappers.align(first, second)) == '<>(<article>(<h1#>(SAME) <aside>(<p#>(SAME))? <p#>(TEXT)+))'


@pytest.mark.parametrize("n", [2, 3, 6])
def test_the_region_that_changes_is_kept_whole(n):
    """Made-up pages without a main element or a telling class: only other pages of the host show what is the template."""
    page = "<body><div class=aa><p>Daily Bread</p></div><div class=bb><div><h2>Ingredients</h2></div><p>{}</p></div><div class=cc><p>All rights reserved</p></div>"
    assert texts_of(*(page.format(f"{i} eggs") for i in range(n))) == [f"Ingredients\n{i} eggs" for i in range(n)]
    assert texts_of(page.format("1 egg")) == ["Daily Bread\nIngredients\n1 egg\nAll rights reserved"]


@pytest.mark.parametrize(("inside", "text"), [
    ('<section id="discussion"><p>a</p></section>', "a"),
    ('<section class="related-work"><p>a</p></section>', "a"),
    ('<div class="share-of-market"><p>a</p></div>', "a"),
    ('<div class="share-buttons"><p>a</p></div><div class="related posts"><p>b</p></div><p>c</p>', "c"),
    ("<p>x is <math><mi>y</mi></math></p>", "x is y"),
    ("<blockquote><p>a</p><footer>b</footer></blockquote><footer>c</footer>", "a\nb"),
    ("<header><h1>Title</h1><p>by x</p></header><p>a</p>", "Title\na"),
])
def test_article_text_that_looks_like_something_else(inside, text):
    assert texts_of(f"<body><article>{inside}</article>") == [text]


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + "x", "<div>x" * 50_000 + "</div>" * 50_000 + "</nav>" * 50_000, "<a " * 350_000, '<a ="' * 200_000, "<script>" + "</script " * 100_000,
    "".join(f"<p>{i}" for i in range(50_000)), "<h2>a<p>b" * 20_000, "<table>" + "<tr><td>1<td>2" * 20_000, "<!-- " * 200_000,
], ids=range(9))
def test_odd_pages_take_seconds(page):
    """Made-up pages that a reader which starts over, or calls itself for each level, never ends on."""
    start = time.monotonic()
    whole, again = (wrappers.fold(wrappers.read_page(page)[0]) for _ in range(2))
    stored = wrappers._unpack(json.loads(json.dumps(wrappers._pack(wrappers.align(whole, again)))))
    assert len(wrappers.extract(page, wrappers.rules(stored))) <= len(page)
    assert time.monotonic() - start < 30


def test_deeply_nested_text_is_kept():
    text = texts_of("<body>" + "<div>a" * 500 + "</div>" * 500 + "<article>b</article>", "<body>" + "<div>c" * 500)
    assert text == ["b", "\n".join("c" * 500)]


def test_stages_judge_rows_without_or_with_a_shared_id(spark):
    """Made-up documents: the word "zorkface" marks the toxic ones."""
    def text(i, toxic):
        return f"{words(100 + i, 30)} {'you zorkface are a zorkface' if toxic else 'good day'}"

    learned = [(i, text(i, i % 2), "a") for i in range(200)]
    odd = [(None, text(900, True), "a"), (None, text(901, False), "a"), (500, text(902, True), "a"), (500, text(903, False), "a"), (501, None, "a"), (None, learned[0][1], "a")]
    df = spark.createDataFrame(learned + odd, "doc_id long, text string, _bad string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    left = toxicity.without_toxic(df, labels)
    assert left.columns == df.columns
    assert sorted(left.collect(), key=str) == sorted(df.where("text is null or text not like '%zorkface%'").collect(), key=str)
    groups = [r for r in near_copies.near_copies(df).collect() if r["doc_id"] is None]
    assert len(groups) == 3 and all(r["kept"] and r["component_id"] is None for r in groups)
    assert near_copies.keep_one_of_each(df).where("doc_id is null").count() == 3


def test_a_worker_remembers_the_words_of_one_job(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string").repartition(4).cache()
    for term in ("moron", "scum", "idiot"):  # three models made up for the test
        model = toxicity.ToxicityModel((term,), (), frozenset(), (-3.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0))
        assert toxicity.score(docs, model).count() == 40

    def kept(batches):
        import gc
        import sys

        for batch in batches:
            n = sum(type(x).__name__ == "TermAutomaton" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": [n], "any": ["_beepframe_worker_state" in sys.modules]})

    found = docs.mapInArrow(kept, "n long, any boolean").collect()
    assert any(r["any"] for r in found) and max(r["n"] for r in found) <= 1
