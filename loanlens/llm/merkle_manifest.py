"""Merkle manifest of a dataset: one digest for all records, and for each record a short proof that it is among them.

The digests of a group's records are the leaves of a tree, in which every ``fan_out`` neighbours have a parent, down to one digest per group; a
tree over those gives the root. Trees are built and kept in blocks of at most ``BLOCK`` leaves, so no task sees more of a group than that.
The store maps the digest of a block's top to its records, each of which maps a digest to its children. A
proof is found by content: it starts from the root alone, opens the record of the digest it stands on, follows the digits of the leaf's rank
and keeps the children it passes by.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage
from loanlens.operators.cumulative import number_rows

#: Most leaves of one block.
BLOCK = 4096
_STORE = "tree string, block long, nodes long, digest string, levels int, records array<struct<digest:string,children:array<string>>>"
_PATH = "array<struct<before:string,after:string>>"


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and the value, or as ``-`` if null."""
    def written(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(written, values)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _levels(fan_out: int) -> int:
    n = 1
    while fan_out ** (n + 1) <= BLOCK:
        n += 1
    return n


def _grow(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """Block tables from the leaves up, until every tree of ``nodes`` (``tree``, ``rank``, ``nodes``, ``digest``) has one node."""
    most = _levels(fan_out)

    def grown(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        digests, records, levels = table["digest"].to_pylist(), [], 0
        n_nodes = table["nodes"][0].as_py()
        while levels < most if n_nodes > fan_out ** most else len(digests) > 1:
            children = [digests[i:i + fan_out] for i in range(0, len(digests), fan_out)]
            digests = [hashlib.sha256("".join(c).encode()).hexdigest() for c in children]
            records += [{"digest": d, "children": c} for d, c in zip(digests, children)]
            levels += 1
        kind = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "nodes": pa.array([-(-n_nodes // fan_out ** most)]),
                         "digest": pa.array(digests), "levels": pa.array([levels], pa.int32()), "records": pa.array([records], kind)})

    found: list[DataFrame] = []
    while not found or (nodes.agg(F.max("nodes")).first()[0] or 0) > 1:
        parted = nodes.select("tree", F.expr(f"rank div {fan_out ** most}").alias("block"), "rank", "nodes", "digest")
        found.append(cut_lineage(parted.groupBy("tree", "block").applyInArrow(grown, _STORE)))
        nodes = found[-1].select("tree", F.col("block").alias("rank"), "nodes", "digest")
    return found


def _descend(requests: DataFrame, above: DataFrame, store: DataFrame, fan_out: int) -> DataFrame:
    """``requests`` (``tree``, ``rank``, ``nodes``, ...) with the digest ``found`` by their rank, its ``path`` up to the root, ``subroot`` and ``root``.

    ``above`` says for each block (``tree``, ``block``) what is known so far: its ``top`` digest, the ``path`` from there, ``subroot`` and ``root``.
    """
    size = fan_out ** _levels(fan_out)
    names = [c for c in requests.columns if c != "nodes"]

    def descended(left: pa.Table, right: pa.Table) -> pa.Table:
        opened = right.to_pylist()[0]
        children = {r["digest"]: r["children"] for r in opened["records"] or []}
        levels = opened["levels"] if left["nodes"][0].as_py() > 1 else 0  # a lone node is its own top
        higher = [(s["before"], s["after"]) for s in opened["path"]]
        found, steps = [], []
        for rank in left["rank"].to_pylist():
            node, segment = opened["top"], []
            for level in range(levels - 1, -1, -1):
                run, digit = children[node], rank % size // fan_out ** level % fan_out
                segment.append(("".join(run[:digit]), "".join(run[digit + 1:])))
                node = run[digit]
            found.append(node)
            steps += segment[::-1]
            steps += higher
        ends = [(levels + len(higher)) * i for i in range(len(found) + 1)]
        flat = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], names=["before", "after"])
        more = {"found": pa.array(found, pa.string()), "path": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                "subroot": pa.array([opened["subroot"]] * len(found), pa.string()), "root": pa.array([opened["root"]] * len(found), pa.string())}
        return pa.table({**{n: left[n] for n in names}, **more})

    opened = above.join(store, above["top"] == store["digest"], "left").drop("digest")
    asked = requests.withColumn("block", F.expr(f"rank div {size}"))
    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema if f.name != "nodes"), "found string", f"path {_PATH}", "subroot string", "root string"]
    return asked.groupBy("tree", "block").cogroup(opened.groupBy("tree", "block")).applyInArrow(descended, ", ".join(schema))


def _to_lowest(blocks: list[DataFrame], above: DataFrame, store: DataFrame, fan_out: int) -> DataFrame:
    """What ``_descend`` needs to know about the lowest blocks, from what is known about the highest."""
    for lower in reversed(blocks[:-1]):
        found = _descend(lower.select("tree", F.col("block").alias("rank"), "nodes"), above, store, fan_out)
        above = cut_lineage(found.withColumnsRenamed({"rank": "block", "found": "top"}))
    return above


def prove_membership(leaves: DataFrame, group: str, order: str, fan_out: int = 2) -> DataFrame:
    """All columns of ``leaves`` with ``subroot``, ``root`` and ``path``, the siblings of each step up to the root.

    ``leaves`` has the digest of each record in ``leaf``. Leaves of a ``group`` ascend by ``order``, then by digest; groups ascend in the byte order of
    their values, null first. A last run with fewer than ``fan_out`` nodes, even one, has a parent as well; a tree of one node needs none.
    Repeated rows are leaves of their own. Without rows there is no root, and the result is empty. Columns named like the new ones are replaced.
    """
    new = ("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("digest"),
                         F.struct(*(c for c in leaves.columns if c not in new)).alias("row"))
    placed = {"row_no": "rank", "group_rows": "nodes"}
    nodes = number_rows(rows, ["tree"], [F.col("order").asc_nulls_first(), F.col("digest")]).withColumnsRenamed(placed)
    blocks = _grow(nodes, fan_out)
    subroots = blocks[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops = number_rows(subroots, ["tree"], [F.col("group")]).withColumnsRenamed(placed)
    upper = _grow(tops, fan_out)
    every_block = functools.reduce(DataFrame.unionAll, [*blocks, *upper])
    store = cut_lineage(every_block.where("levels > 0").select("digest", "levels", "records").dropDuplicates(["digest"]))

    top = F.col("digest")
    above = upper[-1].select("tree", "block", top.alias("top"), F.array().cast(_PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), top.alias("root"))
    found = _descend(tops.select("tree", "rank", "nodes", "group"), _to_lowest(upper, above, store, fan_out), store, fan_out)
    above = cut_lineage(found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("found").alias("top"), "path",
                                     F.col("found").alias("subroot"), "root"))
    found = _descend(nodes.select("tree", "rank", "nodes", "row"), _to_lowest(blocks, above, store, fan_out), store, fan_out)
    return found.select("row.*", *new)


def verify_claims(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The proof of every leaf, and whether the digest that somebody ``claimed`` for it leads to the same root.

    All columns of ``leaves`` but ``claimed`` stay; ``subroot``, ``root``, ``proof_sha256`` (all siblings up to the root), ``folded_root`` (what the claim and
    the siblings give) and ``verified`` are new. A null claim stands for the leaf itself. See ``prove_membership`` for the order of leaves.
    """
    proved = prove_membership(leaves, group, order).withColumn("folded_root", fold_path(F.coalesce("claimed", "leaf"), F.col("path")))
    return proved.withColumns({"proof_sha256": path_digest(F.col("path")), "verified": F.col("folded_root") == F.col("root")}).drop("claimed", "path")
