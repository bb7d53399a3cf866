"""A large landing that arrives in parts."""

import datetime as dt
import os
import tempfile

from vulnlake.plans import refresh
from vulnlake.sources.schemas import LANDED_ELEMENT_DDL


def _part(spark, *positions):
    landed = dt.datetime(2024, 1, 9)
    made = [
        ("2024-01-01_to_2024-01-08.json", landed, at, {"id": f"CVE-2024-{at}", "published": "2024-01-02T00:00:00.000", "references": [{"url": f"u{at}"}]})
        for at in positions
    ]
    return spark.createDataFrame([dict(zip(("source_file", "landed_at", "position", "cve"), row)) for row in made], LANDED_ELEMENT_DDL)


def test_parts_of_a_landing_add_up_and_come_once(spark):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="run-parts-", dir="/tmp"), "warehouse")
    later = 1 << refresh.STRETCH_BITS
    for positions in ((0, 1), (later, later + 5), (0, 1)):
        refresh.load_landings(spark, warehouse, _part(spark, *positions))
    found = refresh.bronze_tables(spark, warehouse)
    want = sorted((f"CVE-2024-{at}", f"u{at}") for at in (0, 1, later, later + 5))
    assert sorted((r.cve_id, r.url) for r in found["bronze_references"].collect()) == want
    assert sorted(r.cve_id for r in found["bronze_cve"].collect()) == [cve_id for cve_id, _ in want]
