import random

from skyledger.llm import repeated_lines


def edit_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def expected(docs):
    """Compare every line with every earlier one; below five words, only equal ones count."""
    lines = [
        (doc_id, number, line.encode().split())
        for doc_id, text in sorted(docs)
        for number, line in enumerate((text or "").split("\n"))
        if line.encode().split()
    ]
    out = {}
    for i, (doc_id, number, words) in enumerate(lines):
        if any(
            words == other or (min(len(words), len(other)) >= 5 and edit_distance(words, other) <= 1)
            for _, _, other in lines[:i]
        ):
            out.setdefault(doc_id, []).append(number)
    return out


def made_up_docs(seed):
    pick = random.Random(seed)
    seeds = [[pick.choice("abcdé") for _ in range(n)] for n in (4, 5, 5, 6, 7, 8, 9, 9, 12, 20, 41)]
    docs = []
    for doc_id in range(40):
        lines = []
        for _ in range(pick.randint(0, 5)):
            words = list(pick.choice(seeds))
            for _ in range(pick.choice([0, 1, 1, 2, 3])):
                at = pick.randrange(len(words))
                words[at : at + pick.randint(0, 1)] = pick.choice([[], ["z"], ["a"]])
            lines.append(pick.choice([" ", "  ", "\t"]).join(words))
        docs.append((doc_id * 3, pick.choice(["\n", "\n\n", "\r\n"]).join(lines)))
    return docs + [(1, None), (2, ""), (4, "\n\n"), (5, "x " * 30000), (500, "x " * 30001)]


def test_lines_equal_comparing_every_pair(spark):
    for seed in (1, 2):
        docs = made_up_docs(seed)
        frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "0 AS line", "1 AS hash")
        want = expected([d for d in docs if len(d[1] or "") < 9999]) | {500: [0]}
        got = {r.doc_id: r.lines for r in repeated_lines.repeated_lines(frame).collect()}
        assert got == want
        kept = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(frame).collect()}
        assert len(kept) == len(docs)
        for doc_id, text in docs:
            gone = want.get(doc_id, [])
            rest = [x for i, x in enumerate((text or "").split("\n")) if i not in gone]
            assert kept[doc_id].removed_lines == len(gone)
            assert kept[doc_id].text == (None if text is None else "\n".join(rest))
            assert kept[doc_id].line == 0


def test_short_lines_and_scripts_without_blanks(spark):
    docs = [
        (1, "All rights reserved.\n\n}\n版权所有，未经许可不得转载。\nสงวนลิขสิทธิ์ทั้งหมด\n目录\n𠀀𠀁𠀂𠀃𠀄𠀅"),
        (2, "All rights reserved.\n\n}\n版权所有，未经许可不得转载。\nสงวนลิขสิทธิ์ทั้งหมด\n目次\n𠀀𠀁𠀂𠀃𠀄𠀇"),
        (3, "All wrongs reserved.\n版权所有，未经同可不得转载。\n版权所有，未经同意就不得转载。\nनया पाठ"),
    ]
    found = repeated_lines.repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert {r.doc_id: r.lines for r in found.collect()} == {2: [0, 2, 3, 4, 6], 3: [1]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_lines.drop_repeated_lines(docs).count() == 0
