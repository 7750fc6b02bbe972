"""Pfair block scheduling (Baruah et al., 1996), where any range of slots can be computed independently.

Each source is a numbered queue, called a lane. For a lane with share ``w``, block ``j`` is released at slot
``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot gets the released block with the earliest
deadline. No deadline is missed, so every lane always deviates from its share by less than one block.

Lanes of equal weight form a band. They have the same release times and deadlines, so they are served round-robin.
A single counter therefore tracks a whole band and gives the same schedule as tracking each lane separately.
"""

import heapq
from collections import deque
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from math import lcm
from typing import NamedTuple

import numpy as np


class Turn(NamedTuple):
    lane: int
    block: int
    release: int
    deadline: int
    slot: int


class PfairScheduler:
    """Schedule blocks by relative ``weights``, without rounding. Deadline ties go to the lower-numbered lane.

    Each weight applies to every lane in a band of consecutive lanes. ``band_sizes`` defaults to one lane per band.
    """

    def __init__(
        self, weights: Sequence[float], band_sizes: Sequence[int] | None = None
    ):
        exact_weights = [Fraction(str(weight)) for weight in weights]
        if not any(exact_weights) or min(exact_weights) < 0:
            raise ValueError("Weights can't be negative or all 0.")
        scale = lcm(*(weight.denominator for weight in exact_weights))
        self.widths = list(band_sizes or [1] * len(exact_weights))
        self.first_lanes = [0, *accumulate(self.widths[:-1])]
        self.parts = {
            band: int(weight * scale)
            for band, weight in enumerate(exact_weights)
            if weight
        }
        self.period = sum(
            scaled_weight * self.widths[band]
            for band, scaled_weight in self.parts.items()
        )

    def share(self, band: int) -> float:
        return self.parts.get(band, 0) / self.period

    def release(self, band: int, block: int) -> int:
        return block * self.period // self.parts[band]

    def deadline(self, band: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.parts[band])

    def next_up(self, band: int, served_count: int) -> tuple[int, int]:
        """Return the next ``(lane, block)`` after ``served_count`` of the band's blocks have been served."""
        block, lane_offset = divmod(served_count, self.widths[band])
        return self.first_lanes[band] + lane_offset, block

    def turns(self, start: int, end: int) -> Iterator[Turn]:
        """Yield the block assignment for each slot in ``[start, end)``."""
        served, ready_heap = self.served_before(start), []
        pending_heap = sorted(
            (self.release(band, count // self.widths[band]), band)
            for band, count in served.items()
        )
        for slot in range(start, end):
            while pending_heap and pending_heap[0][0] <= slot:
                release, band = heapq.heappop(pending_heap)
                heapq.heappush(
                    ready_heap,
                    (
                        self.deadline(band, served[band] // self.widths[band]),
                        band,
                        release,
                    ),
                )
            deadline, band, release = heapq.heappop(ready_heap)
            yield Turn(*self.next_up(band, served[band]), release, deadline, slot)
            served[band] += 1
            heapq.heappush(
                pending_heap,
                (self.release(band, served[band] // self.widths[band]), band),
            )

    def served_before(self, slot: int) -> dict[int, int]:
        """Count the blocks served per band before ``slot``, without replaying the earlier slots.

        All blocks due by then have been served, with priority over any others. The slots they left idle go to
        each lane's next block in deadline order, limited by how many remain after that block's release.
        """
        due_counts = {
            band: slot * weight // self.period for band, weight in self.parts.items()
        }
        served = {band: block * self.widths[band] for band, block in due_counts.items()}
        releases = sorted(
            {self.release(band, block) for band, block in due_counts.items()}
        )
        release_to_index = {release: index for index, release in enumerate(releases)}
        idle_since_release = (
            slot
            - sum(served.values())
            - np.array(list(self._idle_before(due_counts, releases)))
        )
        for band in sorted(
            due_counts, key=lambda band: self.deadline(band, due_counts[band])
        ):
            free_slots = idle_since_release[
                : release_to_index[self.release(band, due_counts[band])] + 1
            ]
            served_early = min(self.widths[band], int(free_slots.min()))
            free_slots -= served_early
            served[band] += served_early
        return served

    def _idle_before(
        self, block_counts: dict[int, int], ends: Sequence[int]
    ) -> Iterator[int]:
        """Yield the idle slot count before each of the ascending ``ends``, with lanes capped at ``block_counts``.

        The count is the running maximum of elapsed slots minus released blocks. It is found by branch and bound:
        slot ranges are bisected until an upper bound rules out a larger value.
        """
        dtype = np.int64 if (ends[-1] + self.period) * self.period < 1 << 62 else object
        bands = [
            (self.parts[band], self.widths[band], count)
            for band, count in block_counts.items()
        ]
        weights, band_sizes, counts = (
            np.array(column, dtype) for column in zip(*bands)
        )

        def count_released_before(slot: int) -> int:
            return int(
                band_sizes @ np.minimum(-(-slot * weights // self.period), counts)
            )

        def idle_upper_bound(slot: int) -> int:
            return (
                int(band_sizes @ np.maximum(slot * weights - counts * self.period, 0))
                // self.period
            )

        idle = 0
        for start, end in pairwise([0, *ends]):
            idle = max(idle, end - count_released_before(end))
            ranges = deque([(start, end, count_released_before(start))])
            while ranges:
                low, high, released_before_low = ranges.popleft()
                if (
                    high - low > 1
                    and high - 1 - released_before_low > idle
                    and idle_upper_bound(high - 1) > idle
                ):
                    mid = (low + high) // 2
                    released_before_mid = count_released_before(mid)
                    idle = max(idle, mid - released_before_mid)
                    ranges += (low, mid, released_before_low), (
                        mid,
                        high,
                        released_before_mid,
                    )
            yield idle
