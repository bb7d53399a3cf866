"""Best-fit packing against a plain search over all bins."""

import random

from vulnlake.llm.packing import Bins


def test_every_item_takes_the_tightest_compatible_bin():
    rng = random.Random(4)
    for _ in range(60):
        capacity, n_sources = rng.choice([10, 50]), rng.choice([1, 3, 12])
        packed = Bins(capacity)
        free: dict[int, int] = {}
        held: dict[int, set] = {}
        for _ in range(4):
            # The same value can name a source and a cluster.
            items = [
                (rng.randrange(capacity + 1), rng.choice([None, *range(n_sources)]), rng.choice([None, *range(30)]))
                for _ in range(rng.randrange(60))
            ]
            placed = packed.place(*(zip(*items) if items else ((), (), ())))
            for i in sorted(range(len(items)), key=lambda i: (-items[i][0], i)):
                length, *keys = items[i]
                content = {(kind, key) for kind, key in enumerate(keys) if key is not None}
                fits = [space for b, space in free.items() if space >= max(length, 1) and not held[b] & content]
                bin_, offset = placed[i]
                assert capacity - offset == min(fits, default=capacity)
                assert (bin_ in free) == bool(fits) and not held.get(bin_, set()) & content
                free[bin_] = capacity - offset - length
                held.setdefault(bin_, set()).update(content)
