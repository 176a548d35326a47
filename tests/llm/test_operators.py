"""Every operator against a plain Python version, on small made-up rows with odd ones among them."""

import random
import re
import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamtally.llm import exchange, jaccard_join, suffix_dedup, toxicity
from streamtally.llm.arrays import distinct, text_bytes
from streamtally.llm.chat_format import conversation_digest
from streamtally.llm.decontamination import find_benchmark_items
from streamtally.llm.exact_dedup import exact_duplicates
from streamtally.llm.exchange import decode_sorted, encode_sorted, shortened
from streamtally.llm.html_extraction import extract_main_text
from streamtally.llm.jaccard_join import near_duplicates
from streamtally.llm.mixing import mix_sources, mixed_documents
from streamtally.llm.substring_dedup import remove_repeated_passages
from streamtally.llm.suffix_dedup import remove_repeated_strings
from streamtally.llm.token_files import pack_ids, unpack_ids
from streamtally.llm.toxicity import fit_toxicity, score_toxicity, with_toxicity

SCHEMA = "doc_id long, text string, source string, block int, size int"


def made_up_texts():
    """Random sentences with shared passages, near copies, exact copies and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = make(40), make(120).split()
    texts = [make(60) + " " + passage + " " + make(20) for _ in range(8)]
    for changes in (0, 1, 1, 2, 3, 5, 8):
        near = list(base)
        for _ in range(changes):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    return [*texts, texts[0], texts[0].upper(), None, "", " \n\t ", "one two", "One\vtwo", "x" * 900, "a b " * 200, make(3000)]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, f"s{i % 3}" if i % 7 else None, 1, 2) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(autouse=True)
def many_blocks(monkeypatch):
    """Cut the small tables of these tests into as many blocks as large ones."""
    monkeypatch.setattr(exchange, "_OWNER_TEXT", 1)


def test_sorted_keys_round_trip():
    rng = np.random.default_rng(1)
    for n, top in ((1, 9), (2, 1 << 63), (5000, 1 << 62), (5000, 6000)):
        keys = np.unique(rng.integers(0, top, n, np.uint64))
        assert (decode_sorted(encode_sorted(keys)) == keys).all()
        short = np.unique(shortened(keys))
        assert (decode_sorted(encode_sorted(short)) == short).all()
        assert n < 5000 or top < 1 << 62 or len(encode_sorted(short)) < 0.6 * len(encode_sorted(keys))


def test_exact_duplicates(docs, rows, empty):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    want = {i: (max(g), len(g), i == max(g), sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.doc_id: tuple(r)[1:] for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    first, want = {}, {}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()} == want
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_strings(docs, rows, empty):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    assert {r.doc_id: (*tuple(r)[1:4], bytes(r.text)) for r in remove_repeated_strings(docs).collect()} == want
    assert remove_repeated_strings(empty).count() == 0


def near_duplicates_by_hand(texts, most_words, percent):
    """Set size and component of every text, from comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        width = min(most_words, len(words))
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates(docs, rows, empty):
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, width=3, percent=90).collect()}
    assert found == near_duplicates_by_hand([r[:2] for r in rows], 3, 90)
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize(("width", "percent", "few"), [(3, 90, 40), (5, 80, 256)])
def test_near_duplicates_among_many_similar_texts(spark, width, percent, few):
    # Made-up copies of copies around the threshold: many are close to the first text but not to each other.
    rng = random.Random(percent)
    texts = [[f"w{rng.randrange(2000)}" for _ in range(200)] for _ in range(3)]
    for _ in range(150):
        copy = list(rng.choice(texts[:3] if rng.random() < 0.7 else texts))
        for _ in range(rng.randint(1, 9)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 2)] = [f"w{rng.randrange(2000)}"] * rng.randint(0, 2)
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, percent, few).collect()}
    want = near_duplicates_by_hand(rows, width, percent)
    assert 3 < len({group for _, group in want.values()}) < len(rows)
    assert found == want


def test_only_sets_that_may_be_linked_are_compared(spark, monkeypatch):
    # Made-up texts that share 150 of 200 words: alike enough to meet, too different for a link. Only the last two have one.
    rng = random.Random(3)
    common = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(common + [f"w{rng.randrange(9999)}" for _ in range(50)])) for i in range(60)]
    rows.append((60, rows[-1][1] + " end"))
    compared = spark.sparkContext.accumulator(0)
    compare_all = jaccard_join._compare_all

    def counting(percent):
        compare = compare_all(percent)

        def count(group):
            compared.add(group.num_rows)
            return compare(group)

        return count

    monkeypatch.setattr(jaccard_join, "_compare_all", counting)
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: min(i, 59) for i in range(61)}
    assert compared.value == 2


def test_benchmark_items(spark, docs, rows, empty):
    words = rows[0][1].split()
    items = [(1, " ".join(words[60:95])), (2, "never seen words in any of these texts"), (3, None), (4, "one two")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, table).collect()}
    assert {d for d, i in found if i == 1} == {0, 1, 2, 3, 4, 5, 6, 7, 15, 16}
    assert {d for d, i in found if i == 4} == {20, 21}
    assert not {i for _, i in found} & {2, 3}
    assert find_benchmark_items(empty, table).count() == 0
    assert find_benchmark_items(docs, table.limit(0)).count() == 0


def test_mix_reaches_its_targets(docs, rows, empty):
    documents, draws = mix_sources(docs, block_words=16)
    found = documents.collect()
    assert len(found) == len(rows)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(r.taken <= 2 * r.size for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * sum(r.size for r in found)) < 1e-6
    assert sum(r.n_words for r in draws.collect()) == sum(r.taken for r in found)
    assert mix_sources(empty)[0].count() == 0


def test_mixed_documents_keep_any_columns(spark, docs):
    names = ["doc_id", "text", "source", "_id", "_copies", "_copy", "id", "copies", "row", "col"]
    table = docs.toDF("doc_id", "text", "source", "_id", "_copies").select("*", *[F.lit(1).alias(c) for c in names[5:]])
    taken = {r.doc_id: r.taken / r.size for r in mix_sources(table)[0].collect() if r.size}
    mixed = mixed_documents(table)
    assert mixed.columns == names
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(abs(copies[i] - share) < 1 for i, share in taken.items())
    assert set(copies) <= set(taken)


def test_conversations_read_back(spark):
    # Made-up turns; some try to imitate the format's own control strings.
    odd = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|im_sep|>"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 5, "system", None), (2, 7, "assistant", "é\n"), (2, 9, "assistant", "")]
    found = {r.conv_id: r for r in conversation_digest(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv in (1, 2):
        own = [(r, t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_ids_unpack_from_any_place():
    ids = np.random.default_rng(3).integers(0, 50000, 1000).astype(np.uint32)
    for bits in (16, 17, 20):
        assert (unpack_ids(pack_ids(ids, bits), bits, 333, 100) == ids[333:433]).all()


def test_toxicity_finds_the_offending_sentence(spark, empty):
    # Made-up documents: the word "grumblort" stands for an insult.
    rng = random.Random(2)
    texts = [". ".join(" ".join(rng.choices("sun moon tree river stone cloud".split(), k=5)) for _ in range(6)) for _ in range(300)]
    rows = [(i, t + (". you grumblort" if i % 5 == 0 else ""), int(i % 5 == 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id % 4 != 2"))
    for r in score_toxicity(docs, model).collect():
        toxic = r.doc_id < 900 and r.doc_id % 5 == 0
        assert (r.score >= 0.3) == toxic
        assert r.offending == (["you grumblort"] if toxic else [])
    assert score_toxicity(empty, fit_toxicity(empty, docs)).count() == 0


def test_page_text(spark):
    menu = "<div><a href='/a'>Home</a></div>"
    pages = [(i, "http://h.example/x", f"<body>{menu}<div>Text {i} &amp; more</div><footer>f</footer></body>") for i in range(8)]
    pages += [(8, None, None), (9, "http://h.example/y", "<nav>n</nav><article><h1>T</h1><p>a\n b<p>c<br>d<script>'</p>'</script></article>z")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i} & more" for i in range(8)}, 8: "", 9: "T\n\na b\n\nc d"}


def main_texts(spark, pages):
    """Main texts of made-up pages of one host."""
    rows = [(i, "http://h.example/x", html) for i, html in enumerate(pages)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [found[i] for i in range(len(rows))]


def test_page_text_without_boxes_that_recur_in_articles(spark):
    box = "<div class='b7'><p>Get our letter</p></div>"
    pages = [f"<article><h2>Summary</h2><p>Text {i}</p>{box}<p>Read on.</p></article>" for i in range(8)]
    assert main_texts(spark, pages) == [f"Summary\n\nText {i}\n\nRead on." for i in range(8)]


def test_page_text_beside_teaser_articles(spark):
    recurring = "<article><h3>Another story</h3><p>that every page of the site names</p></article>"
    pages = [f"<div>Text {i}</div>{recurring}" for i in range(8)]
    pages.append("<article>One</article><article>Two</article><div>The text of this page</div>")
    assert main_texts(spark, pages) == [*(f"Text {i}" for i in range(8)), "One\n\nTwo\n\nThe text of this page"]


def test_page_text_under_names_that_only_resemble_asides(spark):
    page = """<body class="no-sidebar menu"><div class="social"><main id="share"><h2 id="related-work" class="related">Related work</h2>
        <div data-id="menu" title="class=ad" class="share-price">Text</div><div class="box ad">Buy</div></main>Follow us</div></body>"""
    assert main_texts(spark, [page]) == ["Related work\n\nText"]


def test_page_text_of_copied_pages(spark):
    copy = "<html><body><div><p>Text of a page with copies</p></div><div class='ad'>{}</div></body></html>"
    pages = [copy.format(i) for i in range(6)] + [f"<html><body><p>Text {i}</p></body></html>" for i in range(6)]
    assert main_texts(spark, pages) == ["Text of a page with copies"] * 6 + [f"Text {i}" for i in range(6)]


def test_different_strings_with_equal_names(spark):
    """Made-up strings that were searched for because their names by doubling are equal."""
    found = "rfiouefnjlgsvmwjtbaifqpxzpvjuicqzz", "zynfwsmgiosoyaansyoxdjkiidmkpxcvzz"
    texts = [*found, *("-" + x[1:] for x in found), *(x[:-1] + "-" for x in found)]
    rows = [(i, x) for i, x in enumerate(texts)]
    assert not [r for r in remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 34).collect() if r.n_removed]


def test_tokens_match_the_tokenizer(spark, docs, rows, scratch):
    import os

    from tokenizers import Tokenizer

    from streamtally.llm.jobs import default_tokenizer
    from streamtally.llm.token_files import document_tokens, write_token_files

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer, start, want = Tokenizer.from_file(default_tokenizer()), 0, {}
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_token_files(docs, f"{scratch}/tokens", default_tokenizer(), 2)
    assert {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, f"{scratch}/tokens").collect()} == want


def test_long_copies_are_settled_as_a_whole():
    text = "".join(random.Random(1).choices("abcdefgh ", k=20_000))
    block = suffix_dedup._Block(pa.table({"doc_id": [1, 2, 3], "text": [text, text, text]}), 100)
    nothing = np.zeros(0, np.uint64), np.zeros(0, bool)
    assert not len(block.windows([nothing] * 3)[0])


def test_a_set_with_several_pivots_is_sent_once(spark, monkeypatch):
    def sent(percent):
        return lambda group: pa.table({"a": group["id"], "b": group["id"]})

    monkeypatch.setattr(jaccard_join, "_compare_all", sent)
    sets = spark.createDataFrame([(i, [i, i + 1], [1, 2, 3]) for i in range(6)], "id long, signatures array<long>, shingles array<long>")
    assert sorted(r.a for r in jaccard_join._links(sets, 90, 256).collect()) == list(range(6))


def test_learning_toxicity_needs_little_memory():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    texts = [" ".join(rng.choices(words[: 500 if i % 2 else 400], k=8000)) for i in range(160)]
    data, borders = text_bytes(pa.chunked_array([texts]))
    tracemalloc.start()
    toxicity._fit(data, borders, np.arange(160) % 2.0, 2, 0.002)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 14 * len(data)


def test_distinct_names():
    names = np.random.default_rng(3).integers(0, 1 << 62, 500, np.uint64) << np.uint64(2)
    for some in (names[:0], names[:1], np.concatenate([names, names[::3], names[:9]])):
        assert distinct(some).tolist() == sorted(set(some.tolist()))


def test_a_small_table_sends_few_messages(docs, monkeypatch):
    """With many shuffle partitions, too: otherwise their number would count twice, for blocks and for owners."""
    monkeypatch.setattr(exchange, "_OWNER_TEXT", 1 << 21)
    assert exchange._owners(docs) == 1
    monkeypatch.setattr(exchange, "_OWNER_TEXT", 1)
    assert exchange._owners(docs) == 8


def test_texts_stay_in_place_beside_their_toxicity(spark, rows, capsys):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.ToxicityModel(np.full(1 << 18, 0.01, np.float32), -3.0)
    beside = with_toxicity(docs, model)
    beside.explain()
    assert "Exchange" not in capsys.readouterr().out
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert sorted((*r.document, r.score) for r in beside.collect()) == [(*r, scores[r[0]]) for r in rows]


def test_a_toxic_text_takes_all_rows_of_its_id_along(spark, scratch):
    from corpus_pipeline import drop_toxic

    # Texts and labels are made up for the test.
    rows = [(i, "You are a nasty fool." if i % 2 else "A walk in the sun.") for i in range(40)]
    rows += [(1, "A walk in the sun."), (None, "You are a nasty fool."), (None, "A walk in the sun."), (50, None)]
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = drop_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 40, 2), 50]
