"""The four topic categories, and the tracked communities whose posts serve as weakly labelled examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic.operators.relational import collect_small_table

# Category names in label order. The last one is also the fallback for unknown values.
CATEGORIES = ("sport", "ent", "pol", "oth")
OTHER_CATEGORY = CATEGORIES[-1]
OTHER_LABEL = CATEGORIES.index(OTHER_CATEGORY)

# Tracked communities by category, used unless a communities table is provided.
DEFAULT_COMMUNITIES = {
    "sport": ("GymMemes", "soccermemes", "footballmemes", "Nbamemes"),
    "ent": ("Animemes", "moviememes", "tvmemes", "musicmemes", "gamingmemes"),
    "pol": (
        "PoliticalCompassMemes",
        "TheRightCantMeme",
        "PoliticalHumour",
        "PoliticalMemes",
    ),
    "oth": (
        "RelationshipMemes",
        "PhilosophyMemes",
        "CollegeMemes",
        "HistoryMemes",
        "AnimalMemes",
        "ScienceHumour",
    ),
}


def category_name(label: Column) -> Column:
    """Map a numeric label to its category name, defaulting to ``OTHER_CATEGORY``."""
    return F.coalesce(
        F.get(F.lit(list(CATEGORIES)), label.cast("int")), F.lit(OTHER_CATEGORY)
    )


class Community(NamedTuple):
    """A tracked subreddit with its list position, label and category."""

    subreddit: str
    list_pos: int
    label: int
    category: str


@dataclass(frozen=True)
class Taxonomy:
    """Maps tracked communities to labels and categories. Matching is case- and whitespace-sensitive.

    Lookups compile to ``isin`` expressions, so labelling needs no join and is unaffected by data skew.
    """

    communities: tuple[Community, ...]

    @classmethod
    def from_table(cls, communities: DataFrame) -> Taxonomy:
        """Load a taxonomy from the manually maintained communities table."""
        entries = [
            Community(*row)
            for row in collect_small_table(communities.select(*Community._fields))
        ]
        return cls(
            tuple(
                sorted(
                    entries,
                    key=lambda community: (community.list_pos, community.subreddit),
                )
            )
        )

    @classmethod
    def from_names(cls, names_by_category: Mapping[str, Sequence[str]]) -> Taxonomy:
        """Build a taxonomy from each category's community names, preserving their order."""
        entries: list[Community] = []
        for category, names in names_by_category.items():
            for name in names:
                entries.append(
                    Community(
                        name, len(entries) + 1, CATEGORIES.index(category), category
                    )
                )
        return cls(tuple(entries))

    def last_listed(self) -> list[str]:
        """Return the subreddit with the highest ``list_pos`` for each label, breaking ties by ascending name."""
        last_by_label: dict[int, str] = {}
        for community in sorted(
            self.communities, key=lambda entry: (-entry.list_pos, entry.subreddit)
        ):
            last_by_label.setdefault(community.label, community.subreddit)
        return list(last_by_label.values())

    def is_listed(self, subreddit: Column) -> Column:
        """Return a non-null boolean column indicating whether the subreddit is tracked."""
        names = [community.subreddit for community in self.communities]
        return subreddit.isNotNull() & subreddit.isin(names)

    def label(self, subreddit: Column) -> Column:
        """Map a subreddit to its weak label, defaulting to ``OTHER_LABEL``."""
        return self._lookup(subreddit, "label", OTHER_LABEL)

    def category(self, subreddit: Column) -> Column:
        """Map a subreddit to its category name, defaulting to ``OTHER_CATEGORY``."""
        return self._lookup(subreddit, "category", OTHER_CATEGORY)

    def _lookup(self, subreddit: Column, attribute: str, default: int | str) -> Column:
        names_by_value: dict[int | str, list[str]] = {}
        for community in self.communities:
            names_by_value.setdefault(getattr(community, attribute), []).append(
                community.subreddit
            )
        matches = [
            F.when(subreddit.isin(names), value)
            for value, names in names_by_value.items()
        ]
        return F.coalesce(*matches, F.lit(default))


DEFAULT_TAXONOMY = Taxonomy.from_names(DEFAULT_COMMUNITIES)
