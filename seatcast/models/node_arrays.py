"""A tree model as flat arrays, which tasks walk for a batch of rows at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatcast.models.trees import Split, TreeEnsemble


def _get_split_input(split: Split) -> tuple[str, str]:
    return split.predictor, "double" if split.levels is None else "string"


class NodeArrays:
    """The nodes of all trees, roots first. Its size is linear in the model's.

    ``inputs`` lists the predictors that are tested, each with the type as which it is read. A
    split's right child follows its left ``child``; for a leaf that is 0.
    """

    def __init__(self, model: TreeEnsemble):
        self.base = model.base
        self.n_trees = len(model.trees)
        self.predictors = model.predictors
        nodes, splits, children = list(model.trees), {}, {}
        for number, node in enumerate(nodes):
            if isinstance(node, Split):
                splits[number], children[number] = node, len(nodes)
                nodes += [node.left, node.right]
        self.inputs = sorted({_get_split_input(split) for split in splits.values()})
        self.value = np.array([node.value for node in nodes], float)
        self.rows = np.array([node.rows for node in nodes], float)
        self.child, self.input, self.predictor = np.zeros((3, len(nodes)), np.intp)
        self._threshold = np.full(len(nodes), np.nan)

        codes, sent_left = {}, [-1]
        for number, split in splits.items():
            self.child[number] = children[number]
            self.input[number] = self.inputs.index(_get_split_input(split))
            self.predictor[number] = self.predictors.index(split.predictor)
            if split.levels is None:
                self._threshold[number] = split.threshold
            for level in split.levels or ():
                sent_left.append(number << 32 | codes.setdefault(level, len(codes)))
        self._levels = pa.array(codes, pa.string())
        self._sent_left = np.sort(sent_left)

    def encode(self, rows: pa.StructArray) -> np.ndarray:
        """The (input, row) matrix of a batch whose fields begin with the ``inputs``.

        A text becomes its place among the levels that the model names, or the place after them.
        """
        values = np.empty((len(self.inputs), len(rows)))
        for place, (_, kind) in enumerate(self.inputs):
            column = rows.field(place)
            if kind == "string":
                column = pc.index_in(column, self._levels).fill_null(len(self._levels))
            values[place] = column.to_numpy(zero_copy_only=False)
        return values

    def goes_left(self, splits: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Whether each of the encoded ``values`` passes the test of its split."""
        threshold = self._threshold.take(splits)
        left = values <= threshold
        by_level = np.flatnonzero(np.isnan(threshold))
        if len(by_level):
            asked = splits.take(by_level) << 32 | values.take(by_level).astype(np.int64)
            found = self._sent_left.take(
                self._sent_left.searchsorted(asked), mode="clip"
            )
            left[by_level] = found == asked
        return left

    def leaves(self, tree: int, values: np.ndarray) -> np.ndarray:
        """The leaf of each row. A row meets only the tests on its own path."""
        node = np.full(values.shape[1], tree)
        walking = np.flatnonzero(self.child.take(node))
        while len(walking):
            at = node.take(walking)
            at = self.child.take(at) + ~self.goes_left(
                at, values[self.input.take(at), walking]
            )
            node[walking] = at
            walking = walking[self.child.take(at) > 0]
        return node

    def staged_margins(self, values: np.ndarray) -> np.ndarray:
        """By (tree, row), the margin up to and including that tree."""
        added = [
            self.value.take(self.leaves(tree, values)) for tree in range(self.n_trees)
        ]
        return np.cumsum([np.full(values.shape[1], self.base), *added], axis=0)[1:]

    def margins(self, values: np.ndarray) -> np.ndarray:
        added = (
            self.value.take(self.leaves(tree, values)) for tree in range(self.n_trees)
        )
        return sum(added, np.full(values.shape[1], self.base))
