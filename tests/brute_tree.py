"""A direct, single-machine gain-ratio tree used only to check the Spark trainer.

It follows the textbook definitions literally (entropies as sums of
``p * log2(1 / p)``), grows breadth first, and keeps the same tie rules:
ratios compared at 9 decimals, ties to the higher attribute, majority ties to
the smaller class.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict


def entropy(counts) -> float:
    counts = [c for c in counts if c > 0]
    t = sum(counts)
    return sum(c / t * math.log2(t / c) for c in counts)


def grow(rows, candidates=None):
    """rows: list of (features tuple, label).  Returns node dicts in breadth-first order."""
    nodes = []
    frontier = [((), rows)]
    depth = 0
    while frontier:
        frontier.sort(key=lambda pr: [v for _, v in pr[0]])
        nxt = []
        for path, rs in frontier:
            cls = Counter(label for _, label in rs)
            h = entropy(cls.values()) if len(cls) > 1 else 0.0
            pred = min(cls.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            used = {a for a, _ in path}
            width = len(rs[0][0])
            cands = [a for a in (candidates if candidates is not None else range(width))
                     if a not in used and a < width]
            best = None
            if len(cls) > 1:
                t = len(rs)
                for a in cands:
                    branches = defaultdict(Counter)
                    for f, label in rs:
                        branches[f[a]][label] += 1
                    if len(branches) < 2:
                        continue
                    cond = sum(sum(c.values()) / t * entropy(c.values()) for c in branches.values())
                    split = entropy([sum(c.values()) for c in branches.values()])
                    ratio = max(h - cond, 0.0) / split
                    key = (round(ratio, 9), a)
                    if best is None or key > best[0]:
                        best = (key, a)
            split_attr = best[1] if best else None
            nodes.append({"path": path, "depth": depth, "rows": len(rs), "entropy": h,
                          "prediction": pred, "split_attr": split_attr, "pure": len(cls) == 1})
            if split_attr is not None:
                groups = defaultdict(list)
                for f, label in rs:
                    groups[f[split_attr]].append((f, label))
                for v, g in groups.items():
                    nxt.append((path + ((split_attr, v),), g))
        frontier = nxt
        depth += 1
    return nodes


def rule_lines(nodes) -> list[str]:
    leaves = [n for n in nodes if n["split_attr"] is None]
    leaves.sort(key=lambda n: (n["depth"], [v for _, v in n["path"]]))
    return ["".join(f" {a} {v}" for a, v in n["path"]) + " " + n["prediction"] for n in leaves]


def predict(nodes, features):
    """Prediction of the leaf whose path the features satisfy (None when none does)."""
    for n in nodes:
        if n["split_attr"] is None and all(
                a < len(features) and features[a] == v for a, v in n["path"]):
            return n["prediction"]
    return None


def prune(nodes, rows) -> list[dict]:
    """Leaves left after pruning ``nodes`` bottom-up against ``rows``, by plain recursion."""
    by_path = {n["path"]: n for n in nodes}

    def below(path, rs):
        node = by_path[path]
        right = sum(label == node["prediction"] for _, label in rs)
        a = node["split_attr"]
        if a is None:
            return right, [node]
        children = [p for p in by_path if p[:-1] == path and len(p) == len(path) + 1]
        parts = [below(p, [r for r in rs if r[0][a] == p[-1][1]]) for p in children]
        under = sum(n for n, _ in parts)
        return (right, [node]) if right >= under else (under, [leaf for _, leaves in parts for leaf in leaves])

    return below((), rows)[1]
