"""Each operator on small made-up rows against a brute-force version or an exact round trip.

The texts, pages and labels here are invented for the tests. They include NULL and empty
texts, repeated texts, a NULL id, and columns whose names clash with the operators' own.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm import (contamination, exact_dedup, html_text, packing, simhash, substring_dedup, token_files,
                            toxicity, url_filter, warc)
from cardledger.llm.tokens import default_tokenizer_path, encoder

VOCABULARY = [f"w{i}" for i in range(400)]
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text):
    return [w for w in re.split(SPACE, text or "") if w]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.choice([3, 20, 60]))) for _ in range(40)]
    passage = " ".join(rng.choices(VOCABULARY, k=20))
    texts += [f"{t} {passage}\n{t}" for t in texts[:8]] + texts[:6] * 2
    texts += [None, "", " ", "One", "one", "ÄÖ é\u00a0x", "a  b\t\tc \n\n d", "long " * 5000]
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, t, "x", 1, 2, "k") for i, t in rows]
    return spark.createDataFrame(data, "doc_id bigint, text string, key string, mark int, part int, fingerprint string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_exact_copies(docs, rows, nothing):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    got = exact_dedup.text_copies(docs, bucket_keys=8).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)
    assert exact_dedup.text_copies(nothing).count() == 0


def test_simhash_groups(docs, rows, nothing):
    def print_of(text):
        words = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {i: print_of(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(nothing).count() == 0


def test_large_lists_link_like_small_ones(monkeypatch):
    rng = np.random.default_rng(4)
    prints = np.unique(rng.integers(0, 1 << 16, 900, dtype=np.uint64))
    groups = np.zeros(len(prints), np.int64)
    components = []
    for limit in (10**6, 10):
        monkeypatch.setattr(simhash, "SMALL_GROUP", limit)
        root = {int(p): int(p) for p in prints}
        for a, b in zip(*simhash.group_links(groups, prints, 2)):
            root[int(a)] = int(b)
        assert all(root[b] == b for b in root.values())
        parts = defaultdict(set)
        for p, r in root.items():
            parts[r].add(p)
        components.append({frozenset(p) for p in parts.values()})
    assert components[0] == components[1]


def test_repeated_passages(docs, rows, nothing):
    first, expected = {}, {}
    for i, t in rows:
        words = words_of(t)
        cut = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                cut[k:k + 13] = [True] * 13
        expected[i] = (len(words), " ".join(w for w, c in zip(words, cut) if not c), sum(cut))
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.kept_text, sum(s.length for s in r.removed)) for r in got} == expected
    assert any(n for *_, n in expected.values())
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_repeated_rows_lose_the_same_passages(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choices(VOCABULARY, k=20))
    rows = [(1, passage), *[(2, f"a b {passage} c")] * 3, *[(None, f"d {passage}")] * 3]
    rows += [(i, " ".join(f"{i}x{k}" for k in range(n)) + f" {passage}") for i in (None, 3) for n in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    got = [(r.doc_id, r.kept_text) for r in substring_dedup.remove_repeated_passages(table).collect()]
    expected = [(i, t if i == 1 else " ".join(t.replace(passage, "").split())) for i, t in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("steps", [[], [0], [3, 254, 255, 70_000, 1] + [1] * 30, [255] * 9, [300, 5], [70_000, 2**31]])
def test_steps_and_hashes_survive_packing(steps):
    steps = np.array(steps, np.int64)
    if len(steps):
        assert (substring_dedup._unpack_steps(substring_dedup._pack_steps(steps), len(steps)) == steps).all()
    hashes = np.arange(9, dtype=np.uint64) * np.uint64(2**60 + 12345)
    assert (substring_dedup._unpack_hashes(substring_dedup._pack_hashes(hashes)) == hashes % np.uint64(2**56)).all()


def test_words_of_patterned_letters_are_told_apart(spark):
    # The patterns that polynomial hashes take for one another.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = pattern.translate({97: "b", 98: "a"})
    tail = " ".join(VOCABULARY[:12])
    docs = spark.createDataFrame([(1, f"{pattern} {tail}"), (2, f"{other} {tail}")], "doc_id bigint, text string")
    assert all(not r.removed for r in substring_dedup.remove_repeated_passages(docs).collect())


def test_benchmark_items_in_documents(spark, docs, rows, nothing):
    items = [(1, rows[1][1].upper()), (2, "never seen words in a row here"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {" ".join(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    expected = {(i, k) for i, t in rows for k, item in items
                if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    got = contamination.contained_items(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and expected
    assert contamination.contained_items(nothing, benchmark).count() == 0
    assert contamination.contained_items(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_inside_longer_documents(spark):
    docs = spark.createDataFrame([(1, "So it is: Forty-two, he said, and left."), (2, "forty"), (3, "two forty"),
                                  (4, "Forty two"), (5, None)], "doc_id int, text string")
    items = [(1, "forty two"), (2, "Forty!"), (3, "is forty two he"), (4, "it is forty two he said"), (5, "he left")]
    for chosen, expected in ((items, {(1, 1), (4, 1), (1, 2), (2, 2), (3, 2), (4, 2), (1, 3), (1, 4)}),
                             (items[2:3], {(1, 3)})):
        benchmark = spark.createDataFrame(chosen, "item_id int, text string")
        assert {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, benchmark).collect()} == expected


def judged_one_by_one(urls, rules):
    out = []
    for url in urls:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(-len(r.host + r.path), r.host + r.path, r.verdict) for r in rules
                if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        out.append((host, path, *(min(fits)[1:] if fits else (None, "allow"))))
    return out


@pytest.mark.parametrize("filter_limit", [url_filter.MOST_FILTER_BYTES, 0])
def test_url_rules(spark, monkeypatch, filter_limit):
    monkeypatch.setattr(url_filter, "MOST_FILTER_BYTES", filter_limit)
    rng = random.Random(9)
    hosts = ["net", "a.net", "b.a.net", "x.org", "org", "y.x.org", "xnet"]
    paths = ["/", "/en/", "/en/x", "/de/", "/de/long/path/"]
    rules = {(h, p): url_filter.Rule(rng.choice(["allow", "block"]), h, p) for h in hosts[:5] for p in paths if rng.random() < .5}
    rules = [*rules.values(), *(url_filter.Rule("block", f"h{i}.com", f"/{'d' * (i % 9)}/") for i in range(3000))]
    urls = ["http://A.NET/en/x?q", "https://net/", "http://xnet/", "http://a.net", None, "net/", "", "://",
            "http://a.com/x#://net/", "x://u.net/a/://b", "http://h7.com/ddddddd/x", "http://h7.com/dddddd/x",
            "http://net/" + "x" * 100_000]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'x', '?q', '#f'])}" for _ in range(200)]
    rows = [(i % 50 or None, u, "mine") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, rule string")
    got = url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    expected = [(i, *found) for (i, *_), found in zip(rows, judged_one_by_one(urls, rules))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert url_filter.judge_urls(pages.limit(0), rules[:4]).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_filter_cascade_is_exact(spark):
    keys = spark.range(20000).selectExpr("cast(id as string) as key")
    listed = keys.where("cast(key as int) % 7 = 0")
    cascade = url_filter.FilterCascade(listed, keys)
    assert len(cascade.levels) > 1
    wrong = keys.where(cascade.holds(keys.key) != (keys.key.cast("int") % 7 == 0))
    assert wrong.count() == 0


def test_encoder_equals_tokenizer(rows):
    import pyarrow as pa

    encode, fresh = encoder(default_tokenizer_path()), Tokenizer.from_file(default_tokenizer_path())
    texts = [t for _, t in rows] + ["a   b  ", " a", "a\n b", "\n\n\nabc\n\n\ndef\n", "it's 'll, (x). <|endoftext|>",
                                  "a<|endoftext|>\n b <|endoftext|>, c", "<|endoftext|>"]
    ids, bounds = encode.encode(pa.array(texts, pa.string()))
    for k, t in enumerate(texts):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == \
            fresh.encode(t or "", add_special_tokens=False).ids


def test_white_space_beyond_the_split_pattern_is_encoded():
    import pyarrow as pa

    encode, fresh = encoder(default_tokenizer_path()), Tokenizer.from_file(default_tokenizer_path())
    text = "a" + " " * 300_000 + "b<|endoftext|>"
    assert encode.encode(pa.array([text]))[0].tolist() == fresh.encode(text, add_special_tokens=False).ids


def test_short_examples_pack_without_padding(spark):
    docs = spark.createDataFrame([(i, "a b c d") for i in range(5000)], "doc_id bigint, text string").coalesce(1)
    packed = packing.pack_documents(docs, default_tokenizer_path(), packing.Limits(tokens=1024))
    lengths = [r["sum(length)"] for r in packed.groupBy("sequence_id").sum("length").collect()]
    assert sum(lengths) == 25_000 and all(n == 1024 or n & n - 1 == 0 for n in lengths)


def expected_ids(rows, end):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in rows}


def test_token_files_round_trip(docs, rows, nothing):
    files = token_files.write_token_files(docs, default_tokenizer_path())
    start = 0
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist())
           for r in token_files.read_token_files(files).collect()}
    for i, ids in sorted(expected_ids(rows, 2).items()):
        assert got.pop(i) == (start, ids)
        start += len(ids)
    assert not got
    assert token_files.read_token_files(
        token_files.write_token_files(nothing, default_tokenizer_path())).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == bits * 126 and (token_files.unpack_bits(packed, bits, 1001) == ids).all()


@pytest.mark.parametrize("limits", [packing.Limits(64, 64, 64), packing.Limits(64, 3, 40)])
def test_packing_keeps_every_id_within_limits(docs, rows, nothing, limits):
    expected = expected_ids(rows, 0)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, default_tokenizer_path(), limits).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()] == expected[i]
    assert set(pieces) == set(expected)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]]).tolist()[:-1]
        assert sum(r.length for r in own) <= min(limits.tokens, limits.loss_tokens)
        assert len(own) <= limits.segments
    assert packing.pack_documents(nothing, default_tokenizer_path()).count() == 0


def test_toxicity_finds_held_out_documents_and_their_sentences(spark):
    rng = random.Random(2)
    data, labels = [], []
    for i in range(600):
        sentences = [" ".join(rng.choices(VOCABULARY_WORDS, k=8)) for _ in range(rng.randrange(1, 9))]
        toxic = i % 3 == 0
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += rng.choice([" grumbling", " snarled", " grumbled"])
        data.append((i, ". ".join(sentences)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*data, (None, "x"), (1000, None), (1001, "")], "doc_id bigint, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    truth = dict(labels)
    scored = toxicity.score_toxicity(docs, model).withColumn("held", toxicity.held_out(F.col("doc_id"))).collect()
    held = [r for r in scored if r.held and r.doc_id in truth]
    assert sum((r.score >= 0.5) == truth[r.doc_id] for r in held) >= 0.95 * len(held) > 50
    found = [s for r in held for s in r.offending if truth[r.doc_id]]
    assert found and all("grumbl" in s or "snarl" in s for s in found)
    assert [r.score for r in scored if r.doc_id in (1000, 1001)] == [0, 0]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 350 < kept.count() < 450


VOCABULARY_WORDS = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(200)]


def test_html_main_text(spark):
    pages = []
    for i in range(300):
        pages.append((i, f"http://h{i % 3}.x/{i}", f"""<html><head><title>t</title></head><body><header>Site</header>
            <div class=top>Welcome to all</div><div class="ad">Buy {i}</div><h1>Title {i}</h1><p>Body &amp; text {i}<br>
            more<p><b>next</b> {i * 7}<script>var x="</p>";</script><form>Name</form>
            <div id=comments><p>Nice {i}</div><footer>&copy; {i}</footer>"""))
    pages += [(900, None, None), (901, "x", ""), (902, "http://one.x/", "<article><h1>A</h1>b<aside>c</aside></article>d")]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\nBody & text {i} more\nnext {i * 7}" for i in range(300))
    assert (got[900], got[901], got[902]) == ("", "", "A\nb")


def main_texts(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    return [r.text for r in html_text.extract_text(table).orderBy("page_id").collect()]


def test_articles_stay_on_hosts_with_many_copies_or_few_authors(spark):
    page = "<body><div>Hello</div><article><h1>Title {0}</h1><div>By author {1}</div><p>Text {0}</p></article>"
    numbers = [0] * 960 + list(range(1, 41))
    got = main_texts(spark, [(f"http://copies.x/{k}", page.format(i, i % 2)) for k, i in enumerate(numbers)])
    assert got == [f"Title {i}\nBy author {i % 2}\nText {i}" for i in numbers]


def test_one_article_under_many_addresses_stays(spark):
    page = "<div>Seen {} times</div><article><h1>Title</h1><p>Text</p></article>"
    assert set(main_texts(spark, [(f"http://one.x/{i}", page.format(i)) for i in range(250)])) == {"Title\nText"}


def test_small_hosts_have_wrappers_of_their_own(spark):
    pages = [(f"http://h{h}.x/{i}", f"<div>Welcome to h{h}</div><h1>Title {h} {i}</h1><p>Text {i}</p>")
             for h in range(4) for i in range(6)]
    assert main_texts(spark, pages) == [f"Title {h} {i}\nText {i}" for h in range(4) for i in range(6)]


@pytest.mark.parametrize("html, text", [
    ('<body class="has-sidebar"><p>A</p><div class="sidebar">x</div>', "A"),
    ('<body class="search"><div id="content" class="with-sidebar"><p>A</p></div>', "A"),
    ('<main class="search-results search"><p>A</p></main>', "A"),
    ('<div class="widget"><main><p>A</p><div class="wide ad">x</div></main></div><p>x</p>', "A"),
    ('<div class="social"><article class="notice">A</article></div><div class="menu">x</div>', "A"),
    ('<article>A</article><div class="related"><article>x</article></div>', "A"),
    ('<div>A</div><aside><article>x</article></aside>', "A"),
    ('<div>A</div><div id="comments"><article>B</article></div>', "A\nB"),
])
def test_names_mark_only_parts_beside_the_article(html, text):
    assert html_text.main_text(html, set()) == text


def test_deeply_nested_pages(spark):
    deep = "<p>Top</p>" + "<div class=ad>" * 2_000 + "x" + "</div>" * 2_000 + "<div>" * 10_000 + "<p>Text" + "</div>" * 10_000
    steps = "".join(f"<section>{i}" for i in range(1_500))
    assert main_texts(spark, [("http://deep.x/", deep + f"<p>{i}") for i in range(6)]) == [f"Top\n{i}" for i in range(6)]
    assert main_texts(spark, [("http://steps.x/", steps)]) == ["\n".join(map(str, range(1_500)))]


def test_articles_keep_what_other_pages_of_the_host_repeat(spark):
    page = "<nav>Home</nav><article><h1>Title {0}</h1><p>By Ann Lee</p><h2>Summary</h2><p>Text {0}</p></article>"
    for pages in (4, 5, 30):
        got = main_texts(spark, [(f"http://one.x/{i}", page.format(i)) for i in range(pages)])
        assert got == [f"Title {i}\nBy Ann Lee\nSummary\nText {i}" for i in range(pages)]


@pytest.mark.parametrize("html, text", [
    ("<form action=/><div><input type=hidden><h1>Title</h1><p>Long text</p></div><label>Name</label></form>",
     "Title\nLong text"),
    ("<form><nav>x</nav><article>A</article><p>more x than anything else</p></form>", "A"),
    ("<p>Text of some length</p><form>Your name <input></form>", "Text of some length"),
    *((f"<article><p>A</p><div class='{name}'>x</div></article>", "A")
      for name in ("comment-body", "comments-section", "commentlist", "big respond")),
    ("<article><p>A</p><div class='commentary'>B</div></article>", "A\nB"),
    ("<div class='comments-open'><h1>A</h1><p>B</p></div>", "A\nB"),
    ("<p>An <acronym>RFC</acronym> <nobr>is a</nobr> <ruby>text<rp>(</rp><rt>s</rt></ruby> <my-word>here</my-word>"
     "<script>x</script>.", "An RFC is a texts here."),
])
def test_forms_comments_and_unknown_elements(html, text):
    assert html_text.main_text(html, set()) == text


@pytest.mark.parametrize("start", [
    "<html><head><title>x</title><body>", "<head><meta charset=utf-8><title>x</title><style>x</style>",
    "<title>x</title>", "<html><head><noscript><img src=x></noscript><title>x</title></head><body>", "<head>", ""])
def test_pages_without_optional_tags_keep_their_text(start):
    for html in ("<p>A<p>B", "<div>A</div>B", "<b>A</b><p>B", "A<p>B"):
        assert html_text.main_text(start + html, set()) == "A\nB"


def test_tree_matching_aligns_shifted_trees():
    score, pairs = html_text.match_trees({"body": {"nav": {}, "div.a": {"p": {}}}}, {"body": {"div.b": {"p": {}}, "p": {}}})
    assert ("body/div.a/p", "body/div.b/p") in pairs and score == 7


def test_warc_round_trip(spark):
    pages = [(1, "http://a/x", "h" * 200), (2, None, "h" * 200), (3, "u", None), (4, "u", ""), (5, "é://ü/ß", "x" * 99),
             (6, "u", "x" * 99), (7, "u", "é\r\n\r\n" * 50), (8, "u", "é\r\n\r\n" * 50), (None, "u", "q")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in warc.captured_pages(warc.write_warc(table)).collect()}
    original = {2: 1, 8: 7}
    assert set(got) == {i for i, *_ in pages if i}
    for i, url, html in pages[:-1]:
        data, r = (html or "").encode(), got[i]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", original[i]) if i in original else ("response", None))
        assert r.payload is None if i in original else bytes(r.payload) == data
    assert warc.captured_pages(warc.write_warc(table.limit(0))).count() == 0
