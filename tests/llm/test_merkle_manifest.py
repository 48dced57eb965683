import hashlib
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from eventide.llm.merkle_manifest import document_manifest, folded, merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests, width):
    """The root over ``digests`` and the siblings of each, lowest level first."""
    ways, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[k : k + width] for k in range(0, len(level), width)]
        for way, place in zip(ways, at):
            run = runs[place // width]
            way.append((run[: place % width], run[place % width + 1 :]))
        at, level = [place // width for place in at], [sha("".join(run)) for run in runs]
    return level[0], ways


def manifest(rows, width):
    """{row number: (leaf, subroot, root, way)} for rows of (group, id, leaf)."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((k for k, r in enumerate(rows) if r[0] == g), key=lambda k: (rows[k][1] is not None, rows[k][1] or 0, rows[k][2])) for g in groups]
    trees = [tree([rows[k][2] for k in own], width) for own in members]
    root, tops = tree([subroot for subroot, _ in trees], width)
    return {k: (rows[k][2], subroot, root, way + top) for own, (subroot, ways), top in zip(members, trees, tops) for k, way in zip(own, ways)}


@pytest.mark.parametrize("width", [2, 3, 8])
def test_trees_of_all_sizes(spark, width):
    """Rows made up for the test: groups of 1 to 70 rows, one without a name, and missing and repeated ids."""
    sizes = {None: 9, "": 1, "a": 8, "é": 70, "b": 2, **{f"g{k}": 1 for k in range(20)}}
    rows = [(g, None if k == 3 else k // 2 * 7, sha(f"{g}{k}")) for g, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "group string, id long, leaf string, number int").repartition(5)
    got = merkle_manifest(df, "group", ["id"], width).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    way = lambda steps: ["".join(left) + "|" + "".join(right) for left, right in steps]
    assert {r.number: (r.leaf, r.subroot, r.root, [f"{s.left}|{s.right}" for s in r.proof]) for r in got} == {
        k: (leaf, subroot, root, way(steps)) for k, (leaf, subroot, root, steps) in manifest(rows, width).items()
    }
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_few_rows(spark):
    one = spark.createDataFrame([("g", 1, sha("x"))], "group string, id long, leaf string")
    (row,) = merkle_manifest(one, "group", ["id"]).collect()
    assert (row.subroot, row.root, row.proof) == (sha("x"), sha("x"), [])
    assert merkle_manifest(one.limit(0), "group", ["id"]).count() == 0
    same = merkle_manifest(one.unionAll(one).unionAll(one), "group", ["id"]).collect()
    assert [r.root for r in same] == [sha(sha("x") * 3)] * 3


def test_documents(spark, data_root):
    digest = lambda *values: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    for part in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{part}/documents.parquet").collect()
        found = manifest([(d.lang, d.doc_id, digest(d.doc_id, d.source, d.lang, d.n_chars, d.text)) for d in docs], 8)
        want = {}
        for k, (leaf, subroot, root, way) in found.items():
            d = docs[k]
            text = re.sub("[A-Z]", lambda m: m[0].lower(), d.text) if d.text and crc32(str(d.doc_id).encode()) % 3 == 0 else d.text
            fold = digest(d.doc_id, d.source, d.lang, d.n_chars, text)
            for left, right in way:
                fold = sha("".join([*left, fold, *right]))
            want[d.doc_id] = (leaf, subroot, root, sha("".join("".join(left + right) for left, right in way)), fold, fold == root)
        assert {r.doc_id: tuple(r)[1:] for r in document_manifest(spark, f"{data_root}/{part}").collect()} == want
