"""Exact partition-based Jaccard similarity self-join on word shingles (Deng et al., 2015).

Sets of similar size hash their shingles into the same segments. Suppose two sets differ in at most H
shingles, and each segment is allocated 0, 1 or 2 *units* from a probe budget of H + 1. By the pigeonhole
principle, in some segment they differ by fewer shingles than it has units. The first unit looks up the
segment's subset; the second also looks up its one-deletion neighbourhood. Each set allocates its units
to the cheapest lookups, so a passage shared by thousands of documents generates no candidates by itself.

- ``segments`` partitions sets into segment subsets by size band.
- ``short_lists`` handles sets that can allocate all their units to short posting lists, as most can.
- ``allocation`` indexes deletion neighbourhoods for the remaining sets and allocates their units by cost.
- ``verification`` compares candidates exactly, in tiles of bounded size.
- ``join`` deduplicates identical sets, runs these steps and computes connected components.
"""

from bootroom.llm.jaccard.join import drop_near_duplicates, near_duplicate_groups

__all__ = ["drop_near_duplicates", "near_duplicate_groups"]
