"""Data structures and JSON serialization for fitted tree ensembles."""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property


@dataclass(frozen=True)
class Leaf:
    """A leaf that adds ``value`` to the log-odds. ``rows`` is its training row count or share."""

    value: float
    rows: float


@dataclass(frozen=True)
class Split:
    """A decision node that splits on ``predictor``.

    A row goes left if its value is at most ``threshold`` or, cast to a string, is in ``levels``.
    Nulls go right unless ``levels`` contains None.
    """

    predictor: str
    left: "Leaf | Split"
    right: "Leaf | Split"
    threshold: float | None = None
    levels: tuple[str | None, ...] | None = None
    gain: float | None = None

    @cached_property
    def rows(self) -> float:
        return self.left.rows + self.right.rows

    @cached_property
    def value(self) -> float:
        """The mean leaf value of this subtree, weighted by training rows."""
        return (
            self.left.value * self.left.rows + self.right.value * self.right.rows
        ) / self.rows


Node = Leaf | Split


def iter_numbered_nodes(root: Node) -> Iterator[tuple[int, Node]]:
    """Yield (ID, node) in pre-order. The root is 1; node n has children 2n (left) and 2n + 1."""
    stack = [(1, root)]
    while stack:
        node_id, node = stack.pop()
        yield node_id, node
        if isinstance(node, Split):
            stack += [(2 * node_id + 1, node.right), (2 * node_id, node.left)]


def iter_splits(root: Node) -> Iterator[Split]:
    return (node for _, node in iter_numbered_nodes(root) if isinstance(node, Split))


def _parse_node(fields: dict) -> Node:
    if "predictor" not in fields:
        return Leaf(**fields)
    if ("levels" in fields) == ("threshold" in fields):
        raise ValueError(
            f"a split on {fields['predictor']} needs either levels or a threshold"
        )
    parsed = {side: _parse_node(fields[side]) for side in ("left", "right")}
    if "levels" in fields:
        parsed["levels"] = tuple(fields["levels"])
    return Split(**{**fields, **parsed})


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble whose margin (log-odds) is ``base`` plus one leaf value from each tree."""

    predictors: tuple[str, ...]
    base: float
    trees: tuple[Node, ...]

    def __post_init__(self) -> None:
        if unknown := {split.predictor for split in self.splits()} - set(
            self.predictors
        ):
            raise ValueError(
                f"trees split on {sorted(unknown)}, which are not listed predictors"
            )

    def splits(self) -> Iterator[Split]:
        for tree in self.trees:
            yield from iter_splits(tree)

    @property
    def is_additive(self) -> bool:
        """Whether every tree has at most one split, so the margin has one term per predictor."""
        return all(len(list(iter_splits(tree))) <= 1 for tree in self.trees)

    @property
    def expected_margin(self) -> float:
        """The mean margin over the training rows, used as the SHAP base value."""
        return self.base + sum(tree.value for tree in self.trees)

    def split_counts(self) -> dict[str, int]:
        counts = Counter(split.predictor for split in self.splits())
        return {name: counts[name] for name in self.predictors}

    def to_json(self) -> str:
        fields = asdict(
            self, dict_factory=lambda items: {k: v for k, v in items if v is not None}
        )
        return json.dumps(fields, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "TreeEnsemble":
        fields = json.loads(text)
        trees = tuple(_parse_node(tree) for tree in fields["trees"])
        return cls(tuple(fields["predictors"]), float(fields["base"]), trees)
