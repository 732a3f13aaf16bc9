"""A manifest of digests that proves each document's content against one root.

Documents are leaves, ordered by id within their part (a language); runs of
``FAN`` neighbouring nodes are hashed together until one node, the part's
subroot, is left, and the subroots are hashed to the root in the same way.

Every node is labelled with the interval of leaf places that it covers.  From
the root down, each node finds its parent by containment, joined within buckets
of the parent's level; what the parent's interval holds beside the node's own
are its siblings, and these make up the proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.common import stored
from emberlens.llm.ordering import numbered

FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each led by its length in bytes; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above ``leaves`` (``tree, place, size, digest``), level by level.

    Each is ``tree, bucket, lo, hi, size, digest, children``.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels: list[DataFrame] = []
    below = leaves.select("tree", F.col("place").alias("lo"), (F.col("place") + 1).alias("hi"), "size", "digest")
    width = 1
    while width < largest:
        child = F.struct("lo", "hi", "digest")
        grown = below.where(F.col("size") > width).groupBy("tree", F.expr(f"lo div {width * FAN}").alias("bucket")).agg(
            F.array_sort(F.collect_list(child)).alias("children"), F.max("size").alias("size"))
        grown = grown.select("tree", "bucket", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"), "size",
                             F.sha2(F.array_join(F.col("children")["digest"], ""), 256).alias("digest"), "children")
        levels.append(stored(grown, "nodes"))
        below, width = levels[-1].drop("bucket", "children"), width * FAN
    return levels


def _attach(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with ``top`` and ``proof`` by way of the parent whose interval holds theirs.

    ``width`` is the number of places in a bucket.  A node without a parent is the top of its tree.
    """
    p = parents.select(F.col("tree").alias("p_tree"), F.col("bucket").alias("p_bucket"), F.col("lo").alias("p_lo"), F.col("hi").alias("p_hi"),
                       F.col("children").alias("p_children"), F.col("top").alias("p_top"), F.col("proof").alias("p_proof"))
    inside = ((F.col("tree") == F.col("p_tree")) & (F.expr(f"lo div {width}") == F.col("p_bucket"))
              & (F.col("lo") >= F.col("p_lo")) & (F.col("hi") <= F.col("p_hi")))
    digests = lambda keep: F.array_join(F.filter("p_children", keep)["digest"], "")
    step = F.struct(digests(lambda c: c["hi"] <= F.col("lo")).alias("before"), digests(lambda c: c["lo"] >= F.col("hi")).alias("after"))
    return nodes.join(p, inside, "left").select(
        *nodes.columns, F.coalesce("p_top", "digest").alias("top"),
        F.when(F.col("p_tree").isNull(), F.array().cast(STEPS)).otherwise(F.concat(F.array(step), "p_proof")).alias("proof"))


def _prove(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with ``top``, the digest at the top of their tree, and their ``proof`` up to it."""
    above = None
    for height in range(len(levels), 0, -1):
        nodes = levels[height - 1]
        if above is None:
            above = nodes.withColumn("top", F.col("digest")).withColumn("proof", F.array().cast(STEPS))
        else:
            above = _attach(nodes, above, FAN ** (height + 1))
    if above is None:
        return leaves.withColumn("top", F.col("digest")).withColumn("proof", F.array().cast(STEPS))
    spans = leaves.withColumn("lo", F.col("place")).withColumn("hi", F.col("place") + 1)
    return _attach(spans, stored(above, "proofs"), FAN).drop("lo", "hi")


def build_manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, received_leaf`` for every document.

    ``received`` names the column with each text as a copy of the dataset has
    it; ``received_leaf`` is the leaf that this copy gives.  Nulls differ from
    empty values; rows without a language form a part of their own, the first.
    Repeated ids are ordered by their leaves, so rows in another order give the
    same root.  An empty table gives no rows.  Other columns are ignored.
    """
    values = [F.col(c) for c in FIELDS]
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
                         leaf_digest(*values).alias("digest"), leaf_digest(*values[:-1], F.col(received)).alias("received_leaf"))
    leaves = stored(numbered(stored(leaves, "leaves"), "tree", ["doc_id", "digest"]), "leaves")
    levels = _levels(leaves)
    # The top of each tree: the first level on which one node covers all its leaves.
    tops = [leaves.where("size = 1").select("tree", "digest")]
    tops += [nodes.where((F.col("size") > FAN ** i) & (F.col("size") <= FAN ** (i + 1))).select("tree", "digest") for i, nodes in enumerate(levels)]
    parts = reduce(DataFrame.unionByName, tops).select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    parts = stored(numbered(parts, "tree", ["part"]), "parts")
    roots = _prove(parts, _levels(parts)).select(F.col("part").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    return _prove(leaves, levels).join(roots, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "upper").alias("proof"), "received_leaf")


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """Whether each document as received still leads to the root of the original texts.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    """
    folded = build_manifest(docs, received).withColumn("folded_root", fold(F.col("received_leaf"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
