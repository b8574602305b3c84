"""The class vocabulary: label text as data writes it, and display names as results show them.

The two lists are kept apart because they are spelled differently.  Class
order is the vocabulary's ``class_index``, never frequency or alphabetical.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Vocabulary:
    labels: tuple[str, ...]
    display_names: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.labels)

    def encode(self, species: Column) -> Column:
        """class_index of the label equal to ``species`` exactly, else null."""
        pairs = []
        for i, label in enumerate(self.labels):
            pairs += [F.lit(label), F.lit(i)]
        return F.try_element_at(F.create_map(*pairs), species).cast("int")

    def display(self, class_index: Column) -> Column:
        """Display name of a class index (null when out of range)."""
        names = F.array(*[F.lit(n) for n in self.display_names])
        return F.get(names, class_index)

    def display_array(self) -> Column:
        return F.array(*[F.lit(n) for n in self.display_names])


def load_vocabulary(classes: DataFrame) -> Vocabulary:
    """Read the vocabulary table (class_index, label, display_name) into its fixed order."""
    rows = classes.select("class_index", "label", "display_name").collect()
    if not rows:
        raise ValueError("class vocabulary is empty")
    rows = sorted(rows, key=lambda r: r.class_index)
    if [r.class_index for r in rows] != list(range(len(rows))):
        raise ValueError("class_index must run 0..n-1 without gaps or repeats")
    return Vocabulary(tuple(r.label for r in rows), tuple(r.display_name for r in rows))
