"""Declared schemas of the feed documents.

Raw JSON is always read with these schemas, never inferred: inference
would scan the data twice and silently change types when a batch lacks a
field. Missing keys read as null.
"""

from __future__ import annotations

_M3 = (
    "struct<source:string,type:string,"
    "cvssData:struct<version:string,vectorString:string,baseScore:double,baseSeverity:string,"
    "attackVector:string,attackComplexity:string,privilegesRequired:string,userInteraction:string,"
    "scope:string,confidentialityImpact:string,integrityImpact:string,availabilityImpact:string>,"
    "exploitabilityScore:double,impactScore:double>"
)
_M2 = (
    "struct<source:string,type:string,cvssData:struct<version:string,vectorString:string,baseScore:double>,"
    "baseSeverity:string,exploitabilityScore:double,impactScore:double>"
)

# One advisory as the feed sends it.
CVE_DDL = (
    "struct<id:string,sourceIdentifier:string,published:string,lastModified:string,vulnStatus:string,"
    "descriptions:array<struct<lang:string,value:string>>,"
    f"metrics:struct<cvssMetricV31:array<{_M3}>,cvssMetricV30:array<{_M3}>,cvssMetricV2:array<{_M2}>>,"
    "references:array<struct<url:string,source:string,tags:array<string>>>,"
    "configurations:array<struct<nodes:array<struct<operator:string,negate:boolean,"
    "cpeMatch:array<struct<vulnerable:boolean,criteria:string,versionEndExcluding:string,"
    "matchCriteriaId:string>>>>>>>"
)

# A whole fetch response; ``_corrupt_record`` receives text that is not JSON.
DOCUMENT_DDL = (
    "resultsPerPage bigint, startIndex bigint, totalResults bigint, format string, version string, "
    f"timestamp string, vulnerabilities array<struct<cve:{CVE_DDL}>>, _corrupt_record string"
)

CORRUPT_COLUMN = "_corrupt_record"


# The landed-element table: one row per feed element.
LANDED_ELEMENT_DDL = f"source_file string, landed_at timestamp_ntz, position int, cve {CVE_DDL}"
