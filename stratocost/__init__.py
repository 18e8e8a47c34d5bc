"""stratocost: cloud disk storage cost analytics as Spark DataFrame operators.

The package reads disk inventories exported from cloud accounts, prices every
disk against saved retail price pages, groups disks by placement, sizes shared
storage (dedicated arrays or a managed service) for each group, and derives
savings reports, growth projections, migration schedules and consolidation
plans.  Every operator takes and returns DataFrames so that a whole estate is
processed by Spark, never by the driver.
"""

__version__ = "0.1.0"
