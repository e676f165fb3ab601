"""The ``Block`` container and helpers shared by all feature blocks."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame

from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import feature_name
from riskloom.sources.store import OutputFolder

# Feature names derived from each categorical column, keyed by (table, column).
LevelFeatures = dict[tuple[str, str], list[str]]


@dataclass(frozen=True)
class Block:
    """A DataFrame with one row per application or applicant, plus its feature names.

    ``measures`` lists the features determined by the input schema, grouped by family.
    ``level_features`` lists those determined by the categories found in the data.
    """

    name: str
    frame: DataFrame
    measures: Mapping[str, Collection[str]] = field(default_factory=dict)
    level_features: LevelFeatures = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        """Names of the columns usable as model inputs."""
        return [*chain(*self.measures.values(), *self.level_features.values())]

    def layout(self) -> dict:
        """Serialize the feature names to the table metadata format that ``load`` expects."""
        return {
            "measures": {
                family: list(names) for family, names in self.measures.items()
            },
            "level_features": [
                [*source, names] for source, names in self.level_features.items()
            ],
        }

    def save(
        self, folder: OutputFolder, key: str | None = None, **metadata: object
    ) -> Block:
        """Save the block under its name with any extra ``metadata`` and return the stored block.

        Pass ``key`` if the block will be used for point lookups.
        """
        stored_df = folder[self.name].replace(self.frame, self.layout() | metadata, key)
        return replace(self, frame=stored_df)

    @classmethod
    def load(cls, folder: OutputFolder, name: str) -> Block:
        """Load the block that ``save`` wrote under ``name``."""
        df = folder[name].read()
        metadata = folder[name].notes()
        levels = {
            (table, column): names
            for table, column, names in metadata["level_features"]
        }
        return cls(name, df, metadata["measures"], levels)


def level_features(
    table: str,
    vocabulary: Vocabulary,
    prefix: str = "",
    functions: Sequence[str] = ("",),
) -> LevelFeatures:
    """Return the names of a vocabulary's indicators or their aggregates, by (table, column)."""
    names: LevelFeatures = {}
    for level in vocabulary:
        features = [
            feature_name(prefix, level.name, function) for function in functions
        ]
        names.setdefault((table, level.column), []).extend(features)
    return names
