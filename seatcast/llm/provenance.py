"""Fingerprints of input files and code, used to decide whether a cached result can be reused."""

import hashlib
import inspect
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import SparkSession

from seatcast.llm import recipe


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and mtime of every data file at or under ``paths``, without reading it."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return files_df.selectExpr(f"concat_ws('-', count(*), hex({hash_expr}))").first()[0]


def fingerprint_operators() -> str:
    """Hash this package's source code, including defaults, and the current ``recipe`` settings."""
    members = inspect.getmembers(recipe, lambda value: not inspect.ismodule(value))
    digest = hashlib.sha256(
        repr([member for member in members if member[0].isupper()]).encode()
    )
    for module in sorted(
        resources.files(__package__).iterdir(), key=lambda entry: entry.name
    ):
        if module.name.endswith(".py"):
            digest.update(module.read_bytes())
    return digest.hexdigest()
