import hashlib
import random
import re

from skyledger.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def expected(docs, items):
    """Every window of every item against every position of every document."""
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item_words = words_of(item)
            n = min(10, len(item_words))
            windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else ()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def made_up_tables(seed=5):
    pick = random.Random(seed)
    vocabulary = ["a", "b", "C", "dé", "Éa", "x1", "zz"]
    items = [(i, " ".join(pick.choices(vocabulary, k=n))) for i, n in enumerate([14, 30, 10, 9, 6, 4, 11, 25])]
    items += [(20, None), (21, " . "), (22, items[0][1]), (100, items[1][1] + " tail")]
    docs = []
    for i in range(60):
        parts = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 30)))]
        item = pick.choice(items)[1] or ""
        cut = item.split()[pick.randint(0, 3) :]
        parts += [", ".join(cut).upper() if i % 3 else "\n".join(cut)] * pick.randint(0, 2)
        docs.append((i, " ".join(parts)))
    docs += [(60, None), (61, ""), (62, "!?"), (63, "a " * 30000 + items[1][1])]
    docs += [(64, docs[0][1])]
    return docs, items


def check(spark, folder, docs, items, **options):
    d = spark.createDataFrame(docs, "doc_id bigint, text string")
    b = spark.createDataFrame(items, "item_id bigint, text string")
    marked = contamination.mark_leaks(d, b, **options)
    got = {
        r.doc_id: (r.leaks.n_words, r.n, r.leaks.item_ids)
        for r in marked.withColumn("n", contamination.n_hit_words(marked.leaks)).collect()
    }
    assert got == expected(docs, items)


def test_equal_to_comparing_every_window(spark, tmp_path):
    check(spark, tmp_path, *made_up_tables())


def test_many_passes_give_the_same(spark, tmp_path):
    check(spark, tmp_path, *made_up_tables(6), pass_chars=150)


def test_job_columns(spark, tmp_path):
    text = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "x " + text), (2, "y")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, text), (9, text + " z")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r.asDict() for r in contamination.benchmark_leaks(spark, str(tmp_path)).collect()}
    digest = hashlib.sha256
    assert rows[1] == dict(doc_id=1, n_words=12, n_hit=11, n_items=2, items_sha256=digest(b"10,9").hexdigest(), contaminated=True)
    assert rows[2] == dict(doc_id=2, n_words=1, n_hit=0, n_items=0, items_sha256=digest(b"").hexdigest(), contaminated=False)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, leaks int")
    items = spark.createDataFrame([], "item_id string, text string")
    assert contamination.mark_leaks(docs, items).count() == 0
    docs = spark.createDataFrame([("a b",)], "text string")
    assert contamination.mark_leaks(docs, items).first().leaks.n_words == 2
