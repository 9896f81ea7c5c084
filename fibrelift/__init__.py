"""fibrelift: Spark jobs that migrate a fibre-to-the-home inventory into a REST management system.

The source is a dump of the planning database (boxes, outlets, trunks, splitters, patches, terminals,
subscribers, profiles, VLANs, head-ends). The target is known only through the log of what its REST
API answered. The jobs build provisioning payloads, reconcile both sides, diagnose why records do not
match, and write CSV reports, all as DataFrame plans that Spark partitions and shuffles.

Layout:

* ``sources``   reading the source tables and turning the response log into target snapshots
* ``functions`` column expressions (lenient numbers, normal forms, generated ports, masking)
* ``operators`` reusable DataFrame operators (first-match lookups, nesting, paging, comparison, sinks)
* ``plans``     the migration, reconciliation, quality and report jobs
* ``streaming`` the incremental snapshot of the response log
"""

from fibrelift.session import build_session, checkpoint_root
from fibrelift.sources.inventory import Inventory

__all__ = ["Inventory", "build_session", "checkpoint_root"]
