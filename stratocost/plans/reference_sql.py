"""Reference SQL (DuckDB) for the inventory, pricing and report queries.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what one query returns.  The tests compare the Spark
queries with these statements.  ``PARSED_CTE`` is the parse pipeline as a
chain of common table expressions shared by the statements built on it.
"""

# Cleaned export rows, typed and trimmed.
CLEAN_CTE = r"""
clean AS (
    SELECT
        export_file, line_no, disk_id,
        CASE WHEN trim(vm_name, e' \t') = '' THEN NULL ELSE trim(vm_name, e' \t') END AS vm_name,
        CASE WHEN subscription IS NULL OR trim(subscription, e' \t') = '' THEN 'blank'
             ELSE trim(subscription, e' \t') END AS account,
        lower(CASE WHEN trim(region, e' \t') = '' THEN NULL ELSE trim(region, e' \t') END) AS region,
        CASE WHEN zone IS NULL OR trim(zone, e' \t') = '' THEN '0'
             ELSE regexp_replace(trim(zone, e' \t'), '^([0-9]+)\.0$', '\1') END AS zone,
        CASE WHEN vnet IS NULL OR trim(vnet, e' \t') = '' THEN 'blank' ELSE trim(vnet, e' \t') END AS network,
        trim(disk_type, e' \t') AS disk_type,
        coalesce(CASE WHEN regexp_full_match(trim(disk_size, e' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN CAST(trim(disk_size, e' \t') AS DOUBLE) END, 0.0) AS size_gib,
        CASE WHEN regexp_full_match(trim(iops, e' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(iops, e' \t') AS DOUBLE) END AS iops,
        CASE WHEN mbps IS NULL OR trim(mbps, e' \t') = '' THEN 125.0
             WHEN regexp_full_match(trim(mbps, e' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(mbps, e' \t') AS DOUBLE) END AS mbps,
        lower(CASE WHEN trim(disk_status, e' \t') = '' THEN NULL ELSE trim(disk_status, e' \t') END) AS status,
        CASE WHEN regexp_full_match(trim(snapshot_gb, e' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(snapshot_gb, e' \t') AS DOUBLE) END AS snapshot_gb,
        root_flag, disk_usage, description, min_sku
    FROM disk_inventory
    WHERE disk_type IS NOT NULL AND trim(disk_type, e' \t') <> ''
),
classified AS (
    SELECT *,
        CASE WHEN contains(lower(disk_type), 'ultra') THEN 'ultra'
             WHEN contains(lower(disk_type), 'standardssd') THEN 'standard_ssd'
             WHEN contains(lower(disk_type), 'standard') THEN 'hdd'
             WHEN contains(lower(disk_type), 'premiumv2') THEN 'premium_v2'
             WHEN contains(lower(disk_type), 'premium') THEN 'premium' END AS family,
        CASE WHEN contains(lower(disk_type), 'zrs') THEN 'ZRS' ELSE 'LRS' END AS redundancy
    FROM clean
),
floored AS (
    SELECT *,
        CASE WHEN size_gib <= 0 THEN (CASE family WHEN 'hdd' THEN 32.0 WHEN 'premium_v2' THEN 1.0 ELSE 4.0 END)
             ELSE size_gib END AS floored_gib,
        size_gib <= 0 AS floored
    FROM classified
)"""

# Size tiers of the tiered families: (family, tier, lower bound exclusive, upper bound, IOPS, MBps).
TIERS_CTE = r"""
tiers(family, tier, lo_gib, hi_gib, tier_iops, tier_mbps) AS (
    VALUES
        ('premium', 'P1', -1, 4, 120.0, 25.0),
        ('premium', 'P2', 4, 8, 120.0, 25.0),
        ('premium', 'P3', 8, 16, 120.0, 25.0),
        ('premium', 'P4', 16, 32, 120.0, 25.0),
        ('premium', 'P6', 32, 64, 240.0, 50.0),
        ('premium', 'P10', 64, 128, 500.0, 100.0),
        ('premium', 'P15', 128, 256, 1100.0, 125.0),
        ('premium', 'P20', 256, 512, 2300.0, 150.0),
        ('premium', 'P30', 512, 1024, 5000.0, 200.0),
        ('premium', 'P40', 1024, 2048, 7500.0, 250.0),
        ('premium', 'P50', 2048, 4096, 7500.0, 250.0),
        ('premium', 'P60', 4096, 8192, 16000.0, 500.0),
        ('premium', 'P70', 8192, 16384, 18000.0, 750.0),
        ('premium', 'P80', 16384, 32768, 20000.0, 900.0),
        ('standard_ssd', 'E1', -1, 4, 500.0, 100.0),
        ('standard_ssd', 'E2', 4, 8, 500.0, 100.0),
        ('standard_ssd', 'E3', 8, 16, 500.0, 100.0),
        ('standard_ssd', 'E4', 16, 32, 500.0, 100.0),
        ('standard_ssd', 'E6', 32, 64, 500.0, 100.0),
        ('standard_ssd', 'E10', 64, 128, 500.0, 100.0),
        ('standard_ssd', 'E15', 128, 256, 500.0, 100.0),
        ('standard_ssd', 'E20', 256, 512, 500.0, 100.0),
        ('standard_ssd', 'E30', 512, 1024, 500.0, 100.0),
        ('standard_ssd', 'E40', 1024, 2048, 500.0, 100.0),
        ('standard_ssd', 'E50', 2048, 4096, 500.0, 100.0),
        ('standard_ssd', 'E60', 4096, 8192, 2000.0, 400.0),
        ('standard_ssd', 'E70', 8192, 16384, 4000.0, 600.0),
        ('standard_ssd', 'E80', 16384, 32768, 6000.0, 750.0),
        ('hdd', 'S4', -1, 32, 500.0, 60.0),
        ('hdd', 'S6', 32, 64, 500.0, 60.0),
        ('hdd', 'S10', 64, 128, 500.0, 60.0),
        ('hdd', 'S15', 128, 256, 500.0, 60.0),
        ('hdd', 'S20', 256, 512, 500.0, 60.0),
        ('hdd', 'S30', 512, 1024, 500.0, 60.0),
        ('hdd', 'S40', 1024, 2048, 500.0, 60.0),
        ('hdd', 'S50', 2048, 4096, 500.0, 60.0),
        ('hdd', 'S60', 4096, 8192, 1300.0, 300.0),
        ('hdd', 'S70', 8192, 16384, 2000.0, 500.0),
        ('hdd', 'S80', 16384, 32768, 2000.0, 500.0)
)"""

# Price items and the books derived from them.
PRICES_CTE = r"""
items AS (
    SELECT page_no, fetched_at, unnest(generate_series(1, len(items))) AS item_pos, unnest(items) AS it
    FROM price_pages
),
flat AS (
    SELECT page_no, item_pos, it.service_name AS service_name, it.product_name AS product_name,
           it.sku_name AS sku_name, it.meter_name AS meter_name, it.arm_sku_name AS arm_sku_name,
           it.arm_region_name AS arm_region_name, it.price_type AS price_type,
           it.reservation_term AS reservation_term, it.unit_of_measure AS unit_of_measure,
           it.retail_price AS retail_price, it.unit_price AS unit_price
    FROM items
),
book AS (
    SELECT DISTINCT arm_region_name AS region, product_name AS product, sku_name AS sku, meter_name AS meter,
           unit_of_measure AS unit, retail_price
    FROM flat
    WHERE product_name IN ('Azure Premium SSD v2', 'Standard SSD Managed Disks', 'Premium SSD Managed Disks',
                           'Standard HDD Managed Disks', 'Ultra Disks')
      AND coalesce(sku_name, '') <> ''
      AND retail_price IS NOT NULL AND retail_price <> 0 AND unit_price IS NOT NULL AND unit_price <> 0
      AND coalesce(price_type, '') <> 'Reservation'
      AND NOT regexp_matches(lower(coalesce(sku_name, '')), 'reservation|transactions|confidential|burst|mount|operations')
      AND NOT regexp_matches(lower(coalesce(meter_name, '')), 'reservation|transactions|confidential|burst|mount|operations')
),
resolved AS (
    SELECT region, kind, name, count(DISTINCT retail_price) AS distinct_prices,
           CASE WHEN count(DISTINCT retail_price) = 1 THEN min(retail_price) ELSE 0.0 END AS price,
           CASE WHEN count(DISTINCT retail_price) = 1 THEN 'ok' ELSE 'ambiguous' END AS price_status
    FROM (
        SELECT region,
               CASE WHEN product IN ('Premium SSD Managed Disks', 'Standard SSD Managed Disks',
                                     'Standard HDD Managed Disks') THEN 'sku' ELSE 'meter' END AS kind,
               CASE WHEN product IN ('Premium SSD Managed Disks', 'Standard SSD Managed Disks',
                                     'Standard HDD Managed Disks') THEN sku ELSE meter END AS name,
               retail_price
        FROM book
    ) k
    GROUP BY region, kind, name
),
metered AS (
    SELECT region,
        max(CASE WHEN name = 'Premium LRS Provisioned Capacity' THEN price END) AS pv2_cap,
        max(CASE WHEN name = 'Premium LRS Provisioned IOPS' THEN price END) AS pv2_iops,
        max(CASE WHEN name = 'Premium LRS Provisioned Throughput (MBps)' THEN price END) AS pv2_mbps,
        max(CASE WHEN name = 'Ultra LRS Provisioned Capacity' THEN price END) AS ul_cap,
        max(CASE WHEN name = 'Ultra LRS Provisioned IOPS' THEN price END) AS ul_iops,
        max(CASE WHEN name = 'Ultra LRS Provisioned Throughput (MBps)' THEN price END) AS ul_mbps,
        max(CASE WHEN name = 'Premium LRS Provisioned Capacity' THEN price_status END) AS pv2_cap_s,
        max(CASE WHEN name = 'Premium LRS Provisioned IOPS' THEN price_status END) AS pv2_iops_s,
        max(CASE WHEN name = 'Premium LRS Provisioned Throughput (MBps)' THEN price_status END) AS pv2_mbps_s,
        max(CASE WHEN name = 'Ultra LRS Provisioned Capacity' THEN price_status END) AS ul_cap_s,
        max(CASE WHEN name = 'Ultra LRS Provisioned IOPS' THEN price_status END) AS ul_iops_s,
        max(CASE WHEN name = 'Ultra LRS Provisioned Throughput (MBps)' THEN price_status END) AS ul_mbps_s
    FROM resolved WHERE kind = 'meter' GROUP BY region
),
snap AS (
    SELECT arm_region_name AS region, arg_min_null(retail_price, page_no * 100000 + item_pos) AS snap_price
    FROM flat WHERE product_name = 'Standard HDD Managed Disks' AND sku_name = 'Snapshots LRS'
      AND retail_price <> 0 AND unit_price <> 0 AND coalesce(price_type, '') <> 'Reservation'
      AND NOT regexp_matches(lower(coalesce(meter_name, '')), 'reservation|transactions|confidential|burst|mount|operations')
    GROUP BY arm_region_name
)"""

# Every clean row priced; rejected rows keep null costs.
PRICED_CTE = r"""
matched AS (
    SELECT f.*, CAST(trunc(f.floored_gib) AS BIGINT) AS size_int, t.tier, CAST(t.hi_gib AS DOUBLE) AS tier_gib,
           t.tier_iops, t.tier_mbps
    FROM floored f
    LEFT JOIN tiers t ON f.family = t.family AND CAST(trunc(f.floored_gib) AS BIGINT) > t.lo_gib
                     AND CAST(trunc(f.floored_gib) AS BIGINT) <= t.hi_gib
),
joined AS (
    SELECT m.*, rs.price AS tier_price, rs.price_status AS tier_status, mt.*, s.snap_price
    FROM matched m
    LEFT JOIN resolved rs ON rs.kind = 'sku' AND rs.region = m.region AND rs.name = m.tier || ' ' || m.redundancy
    LEFT JOIN metered mt ON mt.region = m.region
    LEFT JOIN snap s ON s.region = m.region
),
costed AS (
    SELECT *,
        CASE WHEN family IS NULL THEN 'unknown family'
             WHEN family IN ('premium', 'standard_ssd', 'hdd') AND tier IS NULL THEN 'size above tier maximum'
        END AS reject_reason,
        greatest(coalesce(iops, 3000.0), 3000.0) AS pv2_i,
        greatest(coalesce(mbps, 125.0), 125.0) AS pv2_m,
        coalesce(iops, 1.0) AS ul_i,
        coalesce(mbps, 1.0) AS ul_m,
        coalesce(snap_price, 0.018) AS snap_p
    FROM joined
),
priced AS (
    SELECT *,
        CASE WHEN reject_reason IS NULL THEN
            CASE WHEN family IN ('premium', 'standard_ssd', 'hdd') THEN tier_gib ELSE CAST(size_int AS DOUBLE) END
        END AS paid_gib,
        CASE WHEN reject_reason IS NULL THEN
            CASE WHEN family IN ('premium', 'standard_ssd', 'hdd') THEN tier_iops
                 WHEN family = 'premium_v2' THEN pv2_i ELSE ul_i END
        END AS eff_iops,
        CASE WHEN reject_reason IS NULL THEN
            CASE WHEN family IN ('premium', 'standard_ssd', 'hdd') THEN tier_mbps
                 WHEN family = 'premium_v2' THEN pv2_m ELSE ul_m END
        END AS eff_mbps,
        CASE WHEN reject_reason IS NULL THEN
            CASE WHEN family IN ('premium', 'standard_ssd', 'hdd') THEN coalesce(tier_price, 0.0)
                 WHEN family = 'premium_v2' THEN 730.0 * size_int * coalesce(pv2_cap, 0.0)
                 ELSE 730.0 * size_int * coalesce(ul_cap, 0.0) END
        END AS cap_cost,
        CASE WHEN reject_reason IS NULL THEN
            CASE WHEN family IN ('premium', 'standard_ssd', 'hdd') THEN 0.0
                 WHEN family = 'premium_v2' THEN 730.0 * ((pv2_i - 3000.0) * coalesce(pv2_iops, 0.0)
                                                          + (pv2_m - 125.0) * coalesce(pv2_mbps, 0.0))
                 ELSE 730.0 * (ul_i * coalesce(ul_iops, 0.0) + ul_m * coalesce(ul_mbps, 0.0)) END
        END AS perf_cost,
        CASE WHEN reject_reason IS NULL THEN
            CASE WHEN snapshot_gb IS NOT NULL THEN snapshot_gb * snap_p
                 ELSE 0.66 * trunc(floored_gib) * snap_p * 1.05 END
        END AS snap_cost,
        CASE WHEN reject_reason IS NULL THEN
            CASE WHEN family IN ('premium', 'standard_ssd', 'hdd') THEN
                     CASE WHEN tier_status = 'ambiguous' THEN 'ambiguous' WHEN tier_status IS NULL THEN 'missing'
                          ELSE 'ok' END
                 WHEN family = 'premium_v2' THEN
                     CASE WHEN 'ambiguous' IN (pv2_cap_s, pv2_iops_s, pv2_mbps_s) THEN 'ambiguous'
                          WHEN pv2_cap_s IS NULL OR pv2_iops_s IS NULL OR pv2_mbps_s IS NULL THEN 'missing'
                          ELSE 'ok' END
                 ELSE
                     CASE WHEN 'ambiguous' IN (ul_cap_s, ul_iops_s, ul_mbps_s) THEN 'ambiguous'
                          WHEN ul_cap_s IS NULL OR ul_iops_s IS NULL OR ul_mbps_s IS NULL THEN 'missing'
                          ELSE 'ok' END
            END
        END AS price_status
    FROM costed
)"""

# VM classes, placement groups, eligibility: the parsed inventory.
PARSED_TAIL_CTE = r"""
rollup AS (
    SELECT vm_name,
        count(*) FILTER (WHERE contains(disk_type, 'Standard')) AS std_volumes,
        count(*) FILTER (WHERE NOT contains(disk_type, 'Standard')) AS perf_volumes,
        coalesce(sum(eff_iops) FILTER (WHERE contains(disk_type, 'Standard')), 0.0) AS std_iops,
        coalesce(sum(eff_mbps) FILTER (WHERE contains(disk_type, 'Standard')), 0.0) AS std_mbps,
        coalesce(sum(eff_iops) FILTER (WHERE NOT contains(disk_type, 'Standard')), 0.0) AS perf_iops,
        coalesce(sum(eff_mbps) FILTER (WHERE NOT contains(disk_type, 'Standard')), 0.0) AS perf_mbps,
        sum(paid_gib) AS capacity_gib,
        list_sort(list_distinct(list(disk_type))) AS disk_types
    FROM priced WHERE vm_name IS NOT NULL AND reject_reason IS NULL
    GROUP BY vm_name
),
tiered_vms AS (
    SELECT *,
        (perf_volumes >= 2 OR (perf_volumes >= 1 AND std_volumes = 1)) AS t2,
        (perf_volumes >= 2 OR (perf_volumes >= 1 AND std_volumes = 1))
            AND (perf_iops > 999 OR perf_mbps > 124) AS t3
    FROM rollup
),
vm_tiers AS (
    SELECT *,
        CAST(CASE
            WHEN t3 AND len(list_filter(disk_types, lambda x: contains(x, 'ULTRA'))) > 0 THEN 5
            WHEN t3 AND (perf_iops / perf_volumes > 3000 OR perf_mbps / perf_volumes > 150
                         OR len(list_filter(disk_types, lambda x: contains(x, 'V2'))) > 0) THEN 4
            WHEN t3 THEN 3
            WHEN t2 THEN 2
            WHEN std_iops > 999 OR std_mbps > 124 THEN 1
            ELSE 0 END AS INTEGER) AS vm_tier,
        CAST(CASE
            WHEN perf_mbps > 1800 THEN 500
            WHEN perf_mbps > 1024 THEN 200
            WHEN std_iops + perf_iops > 0.9 * (SELECT max(iops_limit) FROM array_catalog WHERE rank = 500) THEN 500
            WHEN std_iops + perf_iops > 0.9 * (SELECT max(iops_limit) FROM array_catalog WHERE rank = 200) THEN 200
            ELSE 100 END AS INTEGER) AS min_rank
    FROM tiered_vms
),
vm_class AS (
    SELECT vm_name, CASE WHEN min_rank > 100 THEN vm_tier ELSE 0 END AS vm_tier, min_rank FROM vm_tiers
),
positions AS (
    SELECT account, region, network, zone,
           dense_rank() OVER (ORDER BY export_file, line_no) AS pos
    FROM clean WHERE region IS NOT NULL
),
group_first AS (
    SELECT account, region, network, zone, min(pos) AS z_first, count(*) AS disks
    FROM positions GROUP BY account, region, network, zone
),
group_order AS (
    SELECT *,
        min(z_first) OVER (PARTITION BY account) AS a_first,
        min(z_first) OVER (PARTITION BY account, region) AS r_first,
        min(z_first) OVER (PARTITION BY account, region, network) AS n_first
    FROM group_first
),
groups AS (
    SELECT row_number() OVER (ORDER BY a_first, r_first, n_first, z_first) AS group_id,
           account, region, network, zone, disks
    FROM group_order
),
admitted AS (
    SELECT DISTINCT lower(trim(region, e' \t')) AS region FROM region_ranks WHERE rank >= 200
),
parsed AS (
    SELECT p.export_file, p.line_no, p.disk_id, p.vm_name, p.account, p.region, p.zone, p.network, p.disk_type,
           p.family, p.redundancy, p.floored_gib AS size_gib, p.paid_gib, p.eff_iops, p.eff_mbps, p.cap_cost,
           p.perf_cost, p.snap_cost, p.cap_cost + p.perf_cost + p.snap_cost AS total_cost, p.price_status,
           p.reject_reason,
           NOT (p.root_flag IS NULL OR lower(trim(p.root_flag, e' \t')) IN ('', 'nan', 'null', 'false')) AS is_os,
           coalesce(v.vm_tier, 0) AS vm_tier, coalesce(v.min_rank, 100) AS min_rank, g.group_id,
           p.status, p.snapshot_gb
    FROM priced p
    LEFT JOIN vm_class v ON v.vm_name = p.vm_name
    LEFT JOIN groups g ON g.account = p.account AND g.region = p.region AND g.network = p.network
                      AND g.zone = p.zone
),
parsed_eligible AS (
    SELECT *,
        (NOT is_os) AND coalesce(status IN ('attached', 'unattached', 'reserved', 'activesas', 'readytoupload',
                                            'in-use', 'available'), false)
            AND region IS NOT NULL AND region IN (SELECT region FROM admitted) AS eligible
    FROM parsed
),
usable AS (
    SELECT * FROM parsed_eligible WHERE eligible AND reject_reason IS NULL
),
supported AS (
    SELECT DISTINCT lower(trim(r, e' \t')) AS region FROM (
        SELECT unnest(regions) AS r FROM array_catalog
        UNION ALL SELECT unnest(regions) AS r FROM service_catalog
    ) x
)"""

CLEAN_ONLY = "WITH " + CLEAN_CTE + "\n"
PRICED = "WITH " + CLEAN_CTE + ",\n" + TIERS_CTE + ",\n" + PRICES_CTE + ",\n" + PRICED_CTE + "\n"
PARSED_CTE = PRICED.rstrip() + ",\n" + PARSED_TAIL_CTE + "\n"

CLEAN_INVENTORY_SQL = CLEAN_ONLY + """
SELECT export_file, line_no, disk_id, vm_name, account, region, zone, network, disk_type, size_gib, iops, mbps,
       status, snapshot_gb, root_flag, disk_usage, description, min_sku
FROM clean"""

CLASSIFY_DISKS_SQL = CLEAN_ONLY.rstrip() + """
SELECT disk_type, any_value(family) AS family, any_value(redundancy) AS redundancy, count(*) AS disks
FROM classified GROUP BY disk_type"""

FLOOR_DISK_SIZE_SQL = CLEAN_ONLY.rstrip() + """
SELECT export_file, line_no, family, size_gib, floored_gib, floored FROM floored"""

FLAG_OS_DISKS_SQL = CLEAN_ONLY.rstrip() + """
SELECT trim(root_flag, e' \t') AS root_flag,
       any_value(NOT (root_flag IS NULL OR lower(trim(root_flag, e' \t')) IN ('', 'nan', 'null', 'false'))) AS is_os,
       count(*) AS disks, sum(floored_gib) AS capacity_gib
FROM floored GROUP BY trim(root_flag, e' \t')"""

VALIDATE_INVENTORY_SQL = """
SELECT 'disk_type_present' AS "check",
       count(*) FILTER (WHERE disk_type IS NULL OR trim(disk_type, e' \t') = '') AS affected_rows, false AS failed
FROM disk_inventory
UNION ALL
SELECT 'disk_size_present', count(*) FILTER (WHERE disk_size IS NULL OR trim(disk_size, e' \t') = ''), false
FROM disk_inventory
UNION ALL
SELECT 'disk_size_numeric',
       count(*) FILTER (WHERE trim(disk_size, e' \t') <> ''
                        AND NOT regexp_full_match(trim(disk_size, e' \t'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
       count(*) FILTER (WHERE regexp_full_match(trim(disk_size, e' \t'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) = 0
FROM disk_inventory"""

FILTER_VMS_SQL = CLEAN_ONLY + """
SELECT export_file, line_no, vm_name, disk_type, size_gib FROM clean
WHERE regexp_matches(vm_name, '(?i)^sql-') OR regexp_matches(vm_name, '(?i)erp|etl')"""

LABEL_NETWORKS_SQL = CLEAN_ONLY + """
SELECT export_file, line_no, network,
       CASE WHEN contains(lower(network), 'hub') THEN 'hub' WHEN contains(lower(network), 'core') THEN 'core'
            WHEN contains(lower(network), 'spoke') THEN 'spoke' ELSE network END AS network_label
FROM clean"""

_SEARCH_HIT = """(contains(lower(coalesce(vm_name, '')), '{t}') OR contains(lower(coalesce(description, '')), '{t}')
     OR contains(lower(coalesce(disk_type, '')), '{t}') OR contains(lower(coalesce(account, '')), '{t}')
     OR contains(lower(coalesce(network, '')), '{t}'))"""
_ANY_HIT = " OR ".join(_SEARCH_HIT.format(t=t) for t in ("sql", "archive", "a+b"))

SEARCH_FILTER_SQL = CLEAN_ONLY + f"""
SELECT CASE WHEN {_ANY_HIT} THEN 'include' ELSE 'exclude' END AS mode, export_file, line_no, vm_name
FROM clean"""

SEARCH_STATS_SQL = CLEAN_ONLY.rstrip() + f""",
stats AS (
    SELECT count(*) AS total_rows, count(*) FILTER (WHERE {_ANY_HIT}) AS matched_rows,
           count(*) FILTER (WHERE {_SEARCH_HIT.format(t='sql')}) AS h_sql,
           count(*) FILTER (WHERE {_SEARCH_HIT.format(t='archive')}) AS h_archive,
           count(*) FILTER (WHERE {_SEARCH_HIT.format(t='a+b')}) AS h_ab
    FROM clean
)
SELECT term, hits, total_rows, matched_rows, matched_rows AS kept_rows, total_rows - matched_rows AS dropped_rows
FROM (SELECT 'sql' AS term, h_sql AS hits, * FROM stats
      UNION ALL SELECT 'Archive', h_archive, * FROM stats
      UNION ALL SELECT 'a+b', h_ab, * FROM stats)"""

ELIGIBLE_DISKS_SQL = CLEAN_ONLY.rstrip() + """
SELECT region, count(*) AS disks, sum(floored_gib) AS capacity_gib
FROM floored
WHERE (root_flag IS NULL OR lower(trim(root_flag, e' \t')) IN ('', 'nan', 'null', 'false'))
  AND status IN ('attached', 'unattached', 'reserved', 'activesas', 'readytoupload', 'in-use', 'available')
  AND region IS NOT NULL
  AND region IN (SELECT lower(trim(region, e' \t')) FROM region_ranks WHERE rank >= 200)
GROUP BY region"""

REMAP_ZONES_SQL = CLEAN_ONLY.rstrip() + """,
zm AS (
    SELECT trim(account, e' \t') AS m_account, trim(zone, e' \t') AS m_zone,
           min(trim(physical_zone, e' \t')) AS m_physical, min(trim(account_alias, e' \t')) AS m_alias
    FROM zone_map GROUP BY 1, 2
),
pairs AS (SELECT account, zone, count(*) AS rows FROM clean GROUP BY account, zone)
SELECT p.account, p.zone,
       CASE WHEN e.m_account IS NOT NULL THEN e.m_physical ELSE coalesce(w.m_physical, p.zone) END AS physical_zone,
       coalesce(CASE WHEN e.m_account IS NOT NULL THEN e.m_alias ELSE w.m_alias END, p.account) AS account_alias,
       p.rows
FROM pairs p
LEFT JOIN zm e ON e.m_account = p.account AND e.m_zone = p.zone
LEFT JOIN zm w ON w.m_account = 'all' AND w.m_zone = p.zone"""

REPLICATION_TARGETS_SQL = CLEAN_ONLY.rstrip() + """,
places AS (SELECT DISTINCT region, zone FROM clean WHERE region IS NOT NULL),
rules AS (
    SELECT row_number() OVER (ORDER BY position, region, source_zone) AS rn, region AS r_region,
           source_zone AS r_zone, CASE WHEN target_zone = 'any' THEN '1' ELSE target_zone END AS r_target
    FROM replication_rules
)
SELECT p.region, p.zone, arg_min_null(r.r_target, r.rn) AS replica_zone
FROM places p
LEFT JOIN rules r ON (lower(r.r_region) = p.region OR r.r_region = '*') AND (r.r_zone = p.zone OR r.r_zone = '*')
GROUP BY p.region, p.zone"""

ASSIGN_GROUPS_SQL = PARSED_CTE + """
SELECT group_id, account, region, network, zone, disks FROM groups"""

DISK_PRICE_BOOK_SQL = "WITH " + PRICES_CTE + """
SELECT region, product, sku, meter, unit, retail_price FROM book"""

RESOLVE_PRICES_SQL = "WITH " + PRICES_CTE + """
SELECT region, kind, name, distinct_prices, price, price_status FROM resolved"""

INFRA_PRICE_BOOK_SQL = "WITH " + PRICES_CTE + """,
rated AS (
    SELECT f.arm_region_name AS region, c.sku, c.vm_size,
           CASE WHEN f.price_type = 'Consumption' THEN 'onDemand' ELSE f.reservation_term END AS term,
           f.page_no * 100000 + f.item_pos AS place,
           CASE WHEN f.price_type = 'Consumption' THEN f.retail_price * 730.0
                WHEN contains(f.reservation_term, '1') THEN f.retail_price / 12.0
                WHEN contains(f.reservation_term, '3') THEN f.retail_price / 36.0 END AS rate
    FROM flat f JOIN array_catalog c ON f.arm_sku_name = c.vm_size
    WHERE f.service_name = 'Virtual Machines' AND f.retail_price IS NOT NULL
      AND NOT coalesce(contains(f.product_name, 'Windows'), false)
      AND NOT coalesce(contains(f.meter_name, 'Spot') OR contains(f.meter_name, 'Low'), false)
      AND f.price_type IN ('Consumption', 'Reservation')
)
SELECT region, sku, vm_size, term,
       arg_min(rate, place) AS month_rate,
       CASE WHEN count(DISTINCT rate) = 1 THEN 'ok' ELSE 'ambiguous' END AS price_status
FROM rated WHERE term IS NOT NULL
GROUP BY region, sku, vm_size, term"""

PEERING_RATES_SQL = CLEAN_ONLY.rstrip() + ",\n" + PRICES_CTE + """,
peer AS (
    SELECT arm_region_name AS region,
           CASE WHEN contains(lower(meter_name), 'ingress') THEN 'ingress'
                WHEN contains(lower(meter_name), 'egress') THEN 'egress' END AS direction,
           retail_price, page_no * 100000 + item_pos AS pos
    FROM flat WHERE contains(lower(meter_name), 'intra-region') AND retail_price IS NOT NULL
),
regional AS (
    SELECT region,
           arg_max(retail_price, pos) FILTER (WHERE direction = 'ingress') AS r_in,
           arg_max(retail_price, pos) FILTER (WHERE direction = 'egress') AS r_out
    FROM peer WHERE coalesce(region, '') NOT IN ('', 'Global') GROUP BY region
),
fallback AS (
    SELECT min(retail_price) FILTER (WHERE direction = 'ingress') AS g_in,
           min(retail_price) FILTER (WHERE direction = 'egress') AS g_out
    FROM peer WHERE coalesce(region, '') IN ('', 'Global')
),
regions AS (SELECT DISTINCT region FROM clean WHERE region IS NOT NULL)
SELECT r.region, coalesce(g.r_in, f.g_in, 0.01) AS ingress, coalesce(g.r_out, f.g_out, 0.01) AS egress,
       coalesce(g.r_in, f.g_in, 0.01) + coalesce(g.r_out, f.g_out, 0.01) AS per_gb,
       CASE WHEN g.r_in IS NOT NULL AND g.r_out IS NOT NULL THEN 'region' ELSE 'fallback' END AS source
FROM regions r LEFT JOIN regional g ON g.region = r.region, fallback f"""

MATCH_TIER_SQL = PRICED + """
SELECT family, size_int, tier, tier_gib AS paid_gib, tier_iops AS eff_iops, tier_mbps AS eff_mbps,
       CASE WHEN tier IS NULL THEN 'size above tier maximum' END AS reject_reason, count(*) AS disks
FROM matched WHERE family IN ('premium', 'standard_ssd', 'hdd')
GROUP BY family, size_int, tier, tier_gib, tier_iops, tier_mbps"""

PRICE_TIERED_SQL = PRICED + """
SELECT region, tier, redundancy, any_value(cap_cost) AS month_price, any_value(price_status) AS price_status,
       count(*) AS disks
FROM priced WHERE region IS NOT NULL AND tier IS NOT NULL
GROUP BY region, tier, redundancy"""

PRICE_PREMIUM_V2_SQL = PRICED + """
SELECT export_file, line_no, eff_iops, eff_mbps, cap_cost, perf_cost FROM priced WHERE family = 'premium_v2'"""

PRICE_ULTRA_SQL = PRICED + """
SELECT export_file, line_no, eff_iops, eff_mbps, cap_cost, perf_cost FROM priced WHERE family = 'ultra'"""

PRICE_SNAPSHOTS_SQL = PRICED + """
SELECT export_file, line_no, snapshot_gb IS NOT NULL AS measured,
       CASE WHEN snapshot_gb IS NOT NULL THEN snapshot_gb * snap_p ELSE 0.66 * trunc(floored_gib) * snap_p * 1.05 END
           AS snap_cost,
       CASE WHEN snapshot_gb IS NULL THEN 0.66 * trunc(floored_gib) * snap_p END AS snap_unit_cost
FROM costed WHERE family IS NOT NULL"""

PRICE_DISKS_SQL = PRICED + """
SELECT export_file, line_no, family, paid_gib, eff_iops, eff_mbps, cap_cost, perf_cost, snap_cost,
       cap_cost + perf_cost + snap_cost AS total_cost, price_status, reject_reason
FROM priced"""

RESCALE_SNAPSHOTS_SQL = PRICED + """
SELECT export_file, line_no, snap_cost,
       CASE WHEN snapshot_gb IS NOT NULL THEN snap_cost ELSE 0.66 * trunc(floored_gib) * snap_p * 1.15 END AS new_snap_cost,
       cap_cost + perf_cost
           + CASE WHEN snapshot_gb IS NOT NULL THEN snap_cost ELSE 0.66 * trunc(floored_gib) * snap_p * 1.15 END
           AS new_total_cost
FROM priced WHERE reject_reason IS NULL"""

VM_ROLLUP_SQL = PARSED_CTE + """
SELECT vm_name, std_volumes, perf_volumes, std_iops, std_mbps, perf_iops, perf_mbps, capacity_gib, disk_types
FROM rollup"""

VM_TIER_SQL = PARSED_CTE + """
SELECT vm_name, vm_tier FROM vm_tiers"""

VM_MIN_SKU_SQL = PARSED_CTE + """
SELECT vm_name, min_rank FROM vm_tiers"""

ATTACH_VM_CLASS_SQL = PARSED_CTE + """
SELECT c.vm_name, coalesce(v.vm_tier, 0) AS vm_tier, coalesce(v.min_rank, 100) AS min_rank, count(*) AS disks
FROM clean c LEFT JOIN vm_class v ON v.vm_name = c.vm_name
GROUP BY c.vm_name, v.vm_tier, v.min_rank"""

OS_DISK_STATS_SQL = PARSED_CTE + """
SELECT count(*) FILTER (WHERE is_os) AS os_disks, coalesce(sum(size_gib) FILTER (WHERE is_os), 0.0) AS os_capacity_gib,
       count(*) FILTER (WHERE NOT is_os) AS data_disks
FROM parsed WHERE reject_reason IS NULL"""

INVENTORY_SUMMARY_SQL = PARSED_CTE + """
SELECT count(*) AS disks, coalesce(sum(size_gib), 0.0) AS capacity_gib, count(DISTINCT group_id) AS groups,
       count(DISTINCT region) AS regions, coalesce(sum(cap_cost), 0.0) AS cap_cost,
       coalesce(sum(perf_cost), 0.0) AS perf_cost, coalesce(sum(snap_cost), 0.0) AS snap_cost,
       coalesce(sum(total_cost), 0.0) AS total_cost
FROM usable"""

REGION_BREAKDOWN_SQL = PARSED_CTE + """
SELECT region, count(*) AS disks, sum(size_gib) AS capacity_gib, sum(total_cost) AS total_cost,
       (region IN (SELECT region FROM supported)) OR NOT EXISTS (SELECT 1 FROM supported) AS supported
FROM usable GROUP BY region"""

DISK_TYPE_BREAKDOWN_SQL = PARSED_CTE + """
SELECT disk_type, count(*) AS disks, sum(total_cost) AS total_cost FROM usable GROUP BY disk_type"""

GROUP_BREAKDOWN_SQL = PARSED_CTE + """,
by_type AS (
    SELECT group_id, list({'disk_type': disk_type, 'volumes': volumes, 'capacity_gib': capacity_gib}
                          ORDER BY disk_type) AS by_type
    FROM (SELECT group_id, disk_type, count(*) AS volumes, sum(size_gib) AS capacity_gib
          FROM usable GROUP BY group_id, disk_type) t
    GROUP BY group_id
)
SELECT u.group_id, any_value(u.account) AS account, any_value(u.region) AS region, any_value(u.network) AS network,
       any_value(u.zone) AS zone, count(*) AS volumes, count(DISTINCT u.vm_name) AS vms,
       sum(u.size_gib) AS capacity_gib, sum(u.total_cost) AS total_cost, any_value(b.by_type) AS by_type
FROM usable u JOIN by_type b ON b.group_id = u.group_id
GROUP BY u.group_id"""

GROUP_DETAIL_SQL = PARSED_CTE + """
SELECT group_id, sum(cap_cost) AS cap_cost, sum(perf_cost) AS perf_cost, sum(snap_cost) AS snap_cost,
       sum(total_cost) AS total_cost,
       CASE WHEN count(DISTINCT disk_type) > 1 THEN 'mixed (' || count(DISTINCT disk_type) || ')'
            ELSE min(disk_type) END AS disk_type,
       CASE WHEN count(DISTINCT family) > 1 THEN 'mixed (' || count(DISTINCT family) || ')'
            ELSE min(family) END AS family
FROM usable GROUP BY group_id"""

SUPPORTED_REGIONS_SQL = """
SELECT region, bool_or(in_array) AS in_array, bool_or(in_service) AS in_service
FROM (
    SELECT lower(trim(unnest(regions), e' \t')) AS region, true AS in_array, false AS in_service FROM array_catalog
    UNION ALL
    SELECT lower(trim(unnest(regions), e' \t')), false, true FROM service_catalog
) x
GROUP BY region"""

AVAILABLE_SKUS_SQL = PARSED_CTE + """,
sel(sku, selection_order) AS (VALUES ('X10R1', 1), ('X20R1', 2)),
offers AS (
    SELECT DISTINCT c.sku, c.rank, lower(trim(r, e' \t')) AS region
    FROM (SELECT sku, rank, unnest(regions) AS r FROM array_catalog) c JOIN sel s ON s.sku = c.sku
),
g AS (SELECT DISTINCT group_id, region FROM usable)
SELECT g.group_id, g.region, o.sku, o.rank, false AS skipped FROM g JOIN offers o ON o.region = g.region
UNION ALL
SELECT g.group_id, g.region, NULL, NULL, true FROM g WHERE g.region NOT IN (SELECT region FROM offers)"""

LOAD_SKU_CATALOG_SQL = """
WITH sel(sku, selection_order) AS (VALUES ('X10R1', 1), ('X20R1', 2))
SELECT c.sku, c.rank, s.selection_order,
       CAST(row_number() OVER (PARTITION BY c.sku ORDER BY l.step.raw_gib, l.step.drive_gib) AS INTEGER) AS step,
       l.step.raw_gib AS raw_gib, l.step.drive_gib AS drive_gib, CAST(len(c.regions) AS INTEGER) AS regions
FROM array_catalog c JOIN sel s ON s.sku = c.sku, (SELECT unnest(c.ladder) AS step) l"""

POOL_DEMAND_SQL = PARSED_CTE + """,
sel(sku) AS (VALUES ('X10R1'), ('X20R1')),
offers AS (
    SELECT DISTINCT c.sku, c.rank, lower(trim(r, e' \t')) AS region
    FROM (SELECT sku, rank, unnest(regions) AS r FROM array_catalog) c JOIN sel s ON s.sku = c.sku
),
classes AS (
    SELECT group_id, any_value(region) AS region, min_rank, sum(size_gib) AS gib, sum(eff_iops) AS iops,
           count(*) AS volumes, count(DISTINCT vm_name) AS vms
    FROM usable GROUP BY group_id, min_rank
),
lowest AS (SELECT group_id, min(min_rank) AS low FROM classes GROUP BY group_id),
cand AS (
    SELECT DISTINCT c.group_id, o.sku, o.rank FROM classes c JOIN offers o ON o.region = c.region
)
SELECT d.group_id, d.sku, sum(floor(c.gib)) AS capacity_gib, sum(c.iops) AS iops, sum(c.volumes) AS volumes,
       sum(c.vms) AS vms
FROM cand d JOIN lowest l ON l.group_id = d.group_id AND d.rank >= l.low
JOIN classes c ON c.group_id = d.group_id AND c.min_rank <= d.rank
GROUP BY d.group_id, d.sku"""

LICENSED_CAPACITY_SQL = POOL_DEMAND_SQL.replace(
    "SELECT d.group_id, d.sku, sum(floor(c.gib)) AS capacity_gib, sum(c.iops) AS iops, sum(c.volumes) AS volumes,\n"
    "       sum(c.vms) AS vms",
    "SELECT d.group_id, d.sku, sum(floor(c.gib)) * 0.65 * 1.05 AS licensed_gib",
)

ARRAY_FIXED_COST_SQL = "WITH " + PRICES_CTE + """,
rated AS (
    SELECT f.arm_region_name AS region, c.sku, c.vm_size, f.retail_price / 36.0 AS rate
    FROM flat f JOIN array_catalog c ON f.arm_sku_name = c.vm_size
    WHERE f.service_name = 'Virtual Machines' AND f.retail_price IS NOT NULL
      AND NOT coalesce(contains(f.product_name, 'Windows'), false)
      AND NOT coalesce(contains(f.meter_name, 'Spot') OR contains(f.meter_name, 'Low'), false)
      AND f.price_type = 'Reservation' AND f.reservation_term = '3 Years'
),
vm AS (
    SELECT region, sku, CASE WHEN count(DISTINCT rate) = 1 THEN min(rate) ELSE 0.0 END AS vm
    FROM rated GROUP BY region, sku
),
os AS (SELECT region, price AS os_disk FROM resolved WHERE kind = 'sku' AND name = 'P10 LRS')
SELECT v.region, v.sku, v.vm, coalesce(o.os_disk, 0.0) AS os_disk,
       2.0 * (v.vm + 2.0 * coalesce(o.os_disk, 0.0) + c.nvram_count * (
           c.nvram_gib * coalesce(m.pv2_cap, 0.0) * 730.0
           + (c.nvram_iops - 3000.0) * coalesce(m.pv2_iops, 0.0) * 730.0
           + (c.nvram_mbps - 125.0) * coalesce(m.pv2_mbps, 0.0) * 730.0)) AS fixed_cost
FROM vm v JOIN array_catalog c ON c.sku = v.sku
LEFT JOIN metered m ON m.region = v.region
LEFT JOIN os o ON o.region = v.region"""

# Service model under every service scenario, on the usable disks of service regions.
SERVICE_CTE = r"""
svc_scen AS (
    SELECT scenario_id,
           coalesce(efficiency, 0.65) AS e, coalesce(drr, 2.0) AS drr, coalesce(snapshot_rate, 0.0) AS r,
           lower(trim(coalesce(throughput_mode, 'on'))) AS tmode, coalesce(ignore_iops, false) AS ignore_iops,
           rate_card, coalesce(discount, 0.0) AS d, coalesce(margin, 0.0) AS g,
           coalesce(cloud_discount, 0.0) AS c, coalesce(min_rate, 0.0) AS m,
           coalesce(pace_gib_per_month, 0.0) AS pace
    FROM scenarios WHERE model = 'service'
),
svc_cards AS (
    SELECT unnest(cards) AS cd, unnest(generate_series(1, len(cards))) AS pos FROM service_catalog
),
svc_rates AS (
    SELECT scenario_id, card, drr, CASE WHEN drr < (SELECT min_drr FROM service_catalog) THEN enc ELSE normal END
           AS capacity_rate, per_mbps
    FROM (
        SELECT s.scenario_id, s.drr, k.cd.card AS card, k.cd.normal AS normal, k.cd."encrypted" AS enc,
               k.cd.per_mbps AS per_mbps,
               row_number() OVER (PARTITION BY s.scenario_id
                                  ORDER BY (k.cd.card = s.rate_card) DESC NULLS LAST,
                                           k.cd.normal + k.cd."encrypted" + k.cd.per_mbps, k.pos) AS rn
        FROM svc_scen s, svc_cards k
    ) x WHERE rn = 1
),
svc_tiers AS (SELECT t.mbps AS mbps, t.iops AS iops FROM (SELECT unnest(tiers) AS t FROM service_catalog) x),
svc_top AS (SELECT mbps AS top_mbps FROM svc_tiers ORDER BY iops DESC, mbps DESC LIMIT 1),
svc_regions AS (SELECT DISTINCT lower(trim(unnest(regions), e' \t')) AS region FROM service_catalog),
svc_demand AS (
    SELECT group_id, any_value(region) AS region, sum(size_gib) AS capacity_gib, sum(eff_iops) AS iops,
           sum(eff_mbps) AS mbps, count(DISTINCT vm_name) AS vms, count(*) AS volumes,
           sum(total_cost) AS baseline_cost
    FROM usable WHERE NOT is_os AND region IN (SELECT region FROM svc_regions)
    GROUP BY group_id
),
svc_base AS (
    SELECT s.scenario_id, s.tmode, s.ignore_iops, s.d, s.g, s.c, s.m, s.pace, rt.capacity_rate, rt.per_mbps,
           d.*,
           greatest(d.capacity_gib * (s.e * (1 + s.r / 2)), k.min_gib) AS billed_gib,
           d.iops / k.iops_divisor AS i_dem, d.mbps / k.mbps_divisor AS b_dem,
           k.max_raw_gib, k.iops_limit AS svc_iops_limit, (SELECT max(mbps) FROM svc_tiers) AS max_mbps,
           (SELECT top_mbps FROM svc_top) AS top_mbps
    FROM svc_demand d, svc_scen s JOIN svc_rates rt USING (scenario_id), service_catalog k
),
svc_counts AS (
    SELECT *,
        greatest(1, CAST(ceil(billed_gib / (max_raw_gib * 4.0)) AS BIGINT),
                 CASE WHEN ignore_iops THEN 1 ELSE CAST(ceil(i_dem / svc_iops_limit) AS BIGINT) END,
                 CAST(ceil(b_dem / max_mbps) AS BIGINT)) AS n_on,
        greatest(1, CAST(ceil(billed_gib / (max_raw_gib * 4.0)) AS BIGINT),
                 CASE WHEN ignore_iops THEN 1 ELSE CAST(ceil(i_dem / svc_iops_limit) AS BIGINT) END) AS n_off
    FROM svc_base
),
svc_tiered AS (
    SELECT c.*,
        coalesce((SELECT t.mbps FROM svc_tiers t
                  WHERE t.mbps >= c.b_dem / c.n_on AND (c.ignore_iops OR t.iops >= c.i_dem / c.n_on)
                  ORDER BY t.iops, t.mbps LIMIT 1), c.top_mbps) AS t_on
    FROM svc_counts c
),
svc_sized AS (
    SELECT *,
        CASE WHEN tmode = 'off' THEN true
             WHEN tmode = 'optimized' THEN billed_gib * capacity_rate + n_off * top_mbps * per_mbps
                                           < billed_gib * capacity_rate + n_on * t_on * per_mbps
             ELSE false END AS use_off
    FROM svc_tiered
),
svc_summary AS (
    SELECT scenario_id, group_id, region, capacity_gib, vms, volumes, billed_gib,
           CASE WHEN use_off THEN n_off ELSE n_on END AS arrays,
           CAST(CASE WHEN use_off THEN top_mbps ELSE t_on END AS BIGINT) AS tier_mbps,
           billed_gib * capacity_rate AS capacity_cost,
           (CASE WHEN use_off THEN n_off ELSE n_on END) * (CASE WHEN use_off THEN top_mbps ELSE t_on END) * per_mbps
               AS throughput_cost,
           baseline_cost, d, g, c, m, pace
    FROM svc_sized
),
svc_final AS (
    SELECT *, capacity_cost + throughput_cost AS target_cost,
           CASE WHEN baseline_cost <> 0 THEN (baseline_cost - (capacity_cost + throughput_cost)) / baseline_cost END
               AS save_ratio
    FROM svc_summary
),
committed AS (
    SELECT *, target_cost * (1 - d) * (1 + g) + 0.0 AS target, baseline_cost * (1 - c) AS base
    FROM svc_final
),
committed_rate AS (
    SELECT *, base - target AS savings,
           CASE WHEN base = 0 THEN -1.0 ELSE (base - target) / base END AS rate
    FROM committed
),
terms AS (
    SELECT *, rate >= m AND base > 0 AS included FROM committed_rate
)"""

SERVICE = PARSED_CTE.rstrip() + ",\n" + SERVICE_CTE + "\n"

SERVICE_RATES_SQL = SERVICE + """
SELECT scenario_id, card, drr, capacity_rate, per_mbps FROM svc_rates"""

SIZE_SERVICE_SQL = SERVICE + """
SELECT group_id, billed_gib, arrays, tier_mbps, capacity_cost, throughput_cost, target_cost
FROM svc_final WHERE scenario_id = 4"""

SERVICE_ANALYSIS_SQL = SERVICE + """
SELECT scenario_id, group_id, region, capacity_gib, vms, volumes, billed_gib, arrays, tier_mbps, capacity_cost,
       throughput_cost, target_cost, baseline_cost, save_ratio
FROM svc_final"""

APPLY_COMMERCIALS_SQL = SERVICE + """
SELECT group_id, target, base, savings, rate, included FROM terms WHERE scenario_id = 4"""

PORTFOLIO_SUMMARY_SQL = SERVICE + """
SELECT count(*) AS groups, CAST(coalesce(sum(arrays), 0) AS BIGINT) AS arrays,
       coalesce(sum(capacity_gib), 0.0) AS capacity_gib, coalesce(sum(base), 0.0) AS base,
       coalesce(sum(target), 0.0) AS target, coalesce(sum(base), 0.0) - coalesce(sum(target), 0.0) AS savings,
       CASE WHEN coalesce(sum(base), 0.0) <> 0 THEN (sum(base) - sum(target)) / sum(base) END AS rate,
       (coalesce(sum(base), 0.0) - coalesce(sum(target), 0.0)) * 60 AS savings_60
FROM terms WHERE scenario_id = 4 AND included"""

COMPARE_RUNS_SQL = SERVICE + """
SELECT p.group_id, p.baseline_cost, p.target_cost AS target_4, f5.target_cost AS target_5,
       f6.target_cost AS target_6
FROM terms p
LEFT JOIN svc_final f5 ON f5.group_id = p.group_id AND f5.scenario_id = 5
LEFT JOIN svc_final f6 ON f6.group_id = p.group_id AND f6.scenario_id = 6
WHERE p.scenario_id = 4 AND p.included"""

UNSCHEDULED_CAPACITY_SQL = SERVICE + """
SELECT u.group_id, sum(u.size_gib) AS capacity_gib, count(*) AS volumes, count(DISTINCT u.vm_name) AS vms,
       CASE WHEN sum(u.size_gib) = 0 THEN 0.0
            ELSE coalesce(sum(u.size_gib) FILTER (WHERE u.vm_name IS NULL), 0.0) / sum(u.size_gib) END
           AS unnamed_share
FROM usable u JOIN terms t ON t.group_id = u.group_id AND t.scenario_id = 4 AND NOT t.included
GROUP BY u.group_id"""

INCLUDED_DISKS_SQL = SERVICE + """
SELECT u.export_file, u.line_no, u.group_id, u.size_gib
FROM usable u
WHERE u.group_id IN (SELECT group_id FROM terms WHERE scenario_id = 4 AND included)
   OR NOT EXISTS (SELECT 1 FROM terms WHERE scenario_id = 4 AND included)"""

EFFICIENCY_SWEEP_SQL = PARSED_CTE.rstrip() + ",\n" + SERVICE_CTE.replace(
    "FROM svc_demand d, svc_scen s JOIN svc_rates rt USING (scenario_id), service_catalog k",
    "FROM svc_demand d, svc_scen s JOIN svc_rates rt USING (scenario_id), service_catalog k",
).replace(
    "    FROM scenarios WHERE model = 'service'\n),",
    "    FROM scenarios WHERE model = 'service'\n),\nsweep(eff) AS (VALUES (0.50), (0.55), (0.60), (0.65), (0.70), (0.75), (0.80)),",
).replace(
    "greatest(d.capacity_gib * (s.e * (1 + s.r / 2)), k.min_gib) AS billed_gib,",
    "greatest(d.capacity_gib * (CAST(w.eff AS DOUBLE) * (1 + s.r / 2)), k.min_gib) AS billed_gib, "
    "CAST(w.eff AS DOUBLE) AS eff,",
).replace(
    "FROM svc_demand d, svc_scen s JOIN svc_rates rt USING (scenario_id), service_catalog k\n),",
    "FROM svc_demand d, svc_scen s JOIN svc_rates rt USING (scenario_id), service_catalog k, sweep w\n"
    "    WHERE s.scenario_id = 4\n),",
).replace(
    "    SELECT scenario_id, group_id, region, capacity_gib, vms, volumes, billed_gib,\n",
    "    SELECT scenario_id, eff, group_id, region, capacity_gib, vms, volumes, billed_gib,\n",
) + """
SELECT eff AS efficiency, count(*) AS groups, sum(target_cost) AS target_cost, sum(baseline_cost) AS baseline_cost,
       count(*) FILTER (WHERE target_cost < baseline_cost) AS saving_groups
FROM svc_final GROUP BY eff"""

# Migration of the included groups of the primary service scenario.
MIGRATION_CTE = r"""
prio AS (
    SELECT trim(subscription, e' \t') AS pa, lower(trim(region, e' \t')) AS pr, trim(vnet, e' \t') AS pn,
           trim(zone, e' \t') AS pz,
           min(CASE lower(trim(precedence, e' \t')) WHEN 'early' THEN 1 WHEN 'late' THEN 3 ELSE 2 END) AS prank,
           min(move_order) AS move_order
    FROM move_priorities GROUP BY 1, 2, 3, 4
),
inc AS (
    SELECT t.*, gr.account, gr.network, gr.zone FROM terms t JOIN groups gr ON gr.group_id = t.group_id
    WHERE t.scenario_id = 4 AND t.included
),
ordered AS (
    SELECT i.*, coalesce(p.prank, 2) AS prank, p.move_order,
           CASE coalesce(p.prank, 2) WHEN 1 THEN 'early' WHEN 3 THEN 'late' ELSE 'middle' END AS precedence,
           row_number() OVER (ORDER BY coalesce(p.prank, 2), p.move_order ASC NULLS LAST, i.rate DESC, i.group_id)
               AS position
    FROM inc i LEFT JOIN prio p ON p.pa = i.account AND p.pr = lower(i.region) AND p.pn = i.network AND p.pz = i.zone
),
line AS (
    SELECT *, coalesce(sum(capacity_gib) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
              AS s
    FROM ordered
),
plan AS (
    SELECT *,
        CASE WHEN pace <= 0 THEN 1 ELSE CAST(floor(s / pace) AS INTEGER) + 1 END AS start_month,
        CASE WHEN pace <= 0 THEN 1
             ELSE greatest(CAST(floor(s / pace) AS INTEGER) + 1, CAST(ceil((s + capacity_gib) / pace) AS INTEGER)) END
            AS done_month
    FROM line
),
slices AS (
    SELECT group_id, month, moved_gib, start_month, done_month, position, capacity_gib FROM (
        SELECT p.*, mo.month,
            CASE WHEN pace <= 0 THEN capacity_gib
                 ELSE least(s + capacity_gib, mo.month * pace) - greatest(s, (mo.month - 1) * pace) END AS moved_gib
        FROM plan p, (SELECT unnest(generate_series(p.start_month, p.done_month)) AS month) mo
    ) x WHERE moved_gib > 0
),
cum AS (
    SELECT *, sum(moved_gib) OVER (PARTITION BY group_id ORDER BY month) AS cum_gib FROM slices
),
months AS (SELECT unnest(generate_series(1, (SELECT max(done_month) FROM plan))) AS month),
frac AS (
    SELECT mo.month, p.group_id, p.capacity_gib, p.arrays, p.target, p.baseline_cost, p.start_month, p.done_month,
        CASE WHEN mo.month < p.start_month THEN 0.0 WHEN mo.month >= p.done_month THEN 1.0
             ELSE (SELECT max(c.cum_gib) FROM cum c WHERE c.group_id = p.group_id AND c.month <= mo.month)
                  / p.capacity_gib END AS f
    FROM months mo, plan p
)"""

MIGRATION = SERVICE.rstrip() + ",\n" + MIGRATION_CTE + "\n"

MIGRATION_ORDER_SQL = MIGRATION + """
SELECT group_id, precedence, move_order, rate, position FROM ordered"""

MIGRATION_SLICES_SQL = MIGRATION + """
SELECT group_id, month, moved_gib, start_month, done_month FROM slices"""

PLAN_IO_SQL = MIGRATION + """
SELECT group_id, start_month, done_month, precedence FROM plan"""

MIGRATION_MONTHLY_SQL = MIGRATION + """
SELECT month,
       count(*) FILTER (WHERE start_month <= month AND month <= done_month) AS active_groups,
       coalesce((SELECT sum(moved_gib) FROM slices s WHERE s.month = frac.month), 0.0) AS moved_gib,
       (SELECT sum(moved_gib) FROM slices s WHERE s.month <= frac.month) / (SELECT sum(capacity_gib) FROM plan)
           AS cum_share,
       coalesce(sum(arrays) FILTER (WHERE start_month <= month), 0) AS arrays,
       12 * sum(target * f + baseline_cost * (1 - f)) AS annual_cost
FROM frac GROUP BY month"""

WAVES_CTE = """
vms AS (
    SELECT u.group_id, u.vm_name, sum(u.size_gib) AS capacity_gib
    FROM usable u WHERE u.vm_name IS NOT NULL AND u.group_id IN (SELECT group_id FROM plan)
    GROUP BY u.group_id, u.vm_name
),
mids AS (
    SELECT *, coalesce(sum(capacity_gib) OVER (PARTITION BY group_id ORDER BY capacity_gib DESC, vm_name
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
              + capacity_gib / 2 AS mid
    FROM vms
),
waves AS (
    SELECT m.group_id, m.vm_name, m.capacity_gib,
           coalesce((SELECT min(c.month) FROM cum c WHERE c.group_id = m.group_id AND c.cum_gib > m.mid),
                    (SELECT p.done_month FROM plan p WHERE p.group_id = m.group_id)) AS month
    FROM mids m
)"""

APPORTION_CTE = """
un AS (
    SELECT group_id, sum(size_gib) AS u, count(*) AS v
    FROM usable WHERE vm_name IS NULL AND group_id IN (SELECT group_id FROM plan) GROUP BY group_id
),
shares AS (
    SELECT s.group_id, s.month, un.u * (s.moved_gib / s.capacity_gib) AS unnamed_gib,
           un.v * (s.moved_gib / s.capacity_gib) AS raw, un.v AS v
    FROM slices s JOIN un ON un.group_id = s.group_id
),
ranked AS (
    SELECT *, CAST(floor(raw) AS BIGINT) AS base,
           row_number() OVER (PARTITION BY group_id ORDER BY raw - floor(raw) DESC, month) AS rk,
           v - sum(CAST(floor(raw) AS BIGINT)) OVER (PARTITION BY group_id) AS deficit
    FROM shares
),
app AS (
    SELECT group_id, month, unnamed_gib, base + CASE WHEN rk <= deficit THEN 1 ELSE 0 END AS unnamed_volumes
    FROM ranked
)"""

VM_WAVES_SQL = MIGRATION.rstrip() + ",\n" + WAVES_CTE + """
SELECT group_id, vm_name, capacity_gib, month FROM waves"""

APPORTION_UNNAMED_SQL = MIGRATION.rstrip() + ",\n" + APPORTION_CTE + """
SELECT group_id, month, unnamed_gib, unnamed_volumes FROM app"""

WAVE_SUMMARY_SQL = MIGRATION.rstrip() + ",\n" + WAVES_CTE + ",\n" + APPORTION_CTE + """,
wv AS (SELECT month, count(*) AS vms, sum(capacity_gib) AS g FROM waves GROUP BY month),
ap AS (SELECT month, sum(unnamed_gib) AS g, sum(unnamed_volumes) AS v FROM app GROUP BY month)
SELECT coalesce(wv.month, ap.month) AS month, coalesce(wv.vms, 0) AS vms,
       coalesce(wv.g, 0.0) + coalesce(ap.g, 0.0) AS capacity_gib, CAST(coalesce(ap.v, 0) AS BIGINT) AS unnamed_volumes
FROM wv FULL OUTER JOIN ap ON ap.month = wv.month"""

MERGE_ORPHANS_SQL = SERVICE + """,
per_region AS (
    SELECT region, count(*) FILTER (WHERE savings > 0) AS targets, count(*) FILTER (WHERE savings < 0) AS sources
    FROM terms WHERE scenario_id = 4 GROUP BY region
),
src AS (
    SELECT t.group_id, t.region,
           row_number() OVER (PARTITION BY t.region ORDER BY t.billed_gib DESC, t.group_id) AS rk
    FROM terms t JOIN per_region r ON r.region = t.region AND r.targets = 0 AND r.sources >= 2
    WHERE t.scenario_id = 4 AND t.savings < 0
)
SELECT s.group_id AS source_group, l.group_id AS target_group, s.region
FROM src s JOIN src l ON l.region = s.region AND l.rk = 1 WHERE s.rk > 1"""

SAMPLE_ROWS_SQL = PARSED_CTE + """
SELECT group_id, export_file, line_no, total_rows, total_rows > 1000 AS truncated FROM (
    SELECT group_id, export_file, line_no, count(*) OVER (PARTITION BY group_id) AS total_rows,
           row_number() OVER (PARTITION BY group_id ORDER BY export_file, line_no) AS rn
    FROM usable
) x WHERE rn <= 1000"""

SAVE_AND_RELOAD_DATASET_SQL = PARSED_CTE + """
SELECT export_file, line_no, group_id, total_cost FROM parsed_eligible"""

_RAW_FIELDS = ["vm_name", "subscription", "region", "zone", "vnet", "disk_type", "disk_size", "iops", "mbps",
               "disk_status", "os_type", "root_flag", "disk_usage", "snapshot_gb", "snapshot_count", "description",
               "min_sku"]

PREVIEW_ROWS_SQL = "SELECT export_file, line_no, blanks, disk_type, disk_size FROM (\n    SELECT *, CAST(" + " + ".join(
    f"CASE WHEN {c} IS NULL OR trim({c}, e' \\t') = '' THEN 1 ELSE 0 END" for c in _RAW_FIELDS
) + " AS INTEGER) AS blanks FROM disk_inventory\n) x ORDER BY blanks, export_file, line_no LIMIT 3"

COLUMN_SAMPLES_SQL = "WITH long AS (\n" + "\nUNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, {c} AS value, export_file, line_no FROM disk_inventory "
    f"WHERE {c} IS NOT NULL AND trim({c}, e' \\t') <> ''" for c in _RAW_FIELDS
) + """
),
firsts AS (
    SELECT column_name, value, arg_min(export_file, (export_file, line_no)) AS f,
           min((export_file, line_no)) AS pos
    FROM long GROUP BY column_name, value
)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value FROM (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY pos, value) AS rk FROM firsts
) x WHERE rk <= 3"""

EXPAND_WORKLOAD_SQL = """
WITH t AS (
    SELECT trim(template_key, e' \\t') AS template_key, drives,
           list_sum(list_transform(drives, lambda d: coalesce(d.size_gib, 0.0))) AS g
    FROM vm_templates
),
items AS (
    SELECT w.*, t.drives, t.g, trim(w.template_key, e' \\t') AS tk,
           CAST(CASE lower(trim(w.mode, e' \\t'))
                    WHEN 'count' THEN w.count
                    WHEN 'capacity' THEN CASE WHEN t.g > 0 THEN floor(w.capacity_tib * 1024 / t.g) END END AS BIGINT)
               AS n
    FROM workload_items w JOIN t ON t.template_key = trim(w.template_key, e' \\t')
)
SELECT i.item_id, CAST(inst.i AS INTEGER) AS instance, CAST(dr.k AS INTEGER) AS drive_no, i.tk AS template_key,
       CASE WHEN i.region IS NULL OR trim(i.region, e' \\t') = '' THEN 'eastus' ELSE trim(i.region, e' \\t') END
           AS region,
       CASE WHEN i.zone IS NULL OR trim(i.zone, e' \\t') = '' THEN '0' ELSE trim(i.zone, e' \\t') END AS zone,
       i.network, i.drives[dr.k].disk_type AS disk_type, i.drives[dr.k].root AS root,
       i.drives[dr.k].size_gib AS size_gib, i.drives[dr.k].iops AS iops, i.drives[dr.k].mbps AS mbps
FROM items i, (SELECT unnest(generate_series(1, i.n)) AS i) inst, (SELECT unnest(generate_series(1, len(i.drives))) AS k) dr
WHERE i.n >= 1"""

PARSE_INVENTORY_SQL = PARSED_CTE.rstrip() + """,
zm AS (
    SELECT trim(account, e' \\t') AS m_account, trim(zone, e' \\t') AS m_zone,
           min(trim(physical_zone, e' \\t')) AS m_physical, min(trim(account_alias, e' \\t')) AS m_alias
    FROM zone_map GROUP BY 1, 2
),
rules AS (
    SELECT row_number() OVER (ORDER BY position, region, source_zone) AS rn, region AS r_region,
           source_zone AS r_zone, CASE WHEN target_zone = 'any' THEN '1' ELSE target_zone END AS r_target
    FROM replication_rules
),
repl AS (
    SELECT p.region, p.zone, arg_min_null(r.r_target, r.rn) AS replica_zone
    FROM (SELECT DISTINCT region, zone FROM clean WHERE region IS NOT NULL) p
    LEFT JOIN rules r ON (lower(r.r_region) = p.region OR r.r_region = '*') AND (r.r_zone = p.zone OR r.r_zone = '*')
    GROUP BY p.region, p.zone
)
SELECT pe.export_file, pe.line_no, pe.disk_id, pe.vm_name, pe.account, pe.region, pe.zone, pe.network, pe.disk_type,
       pe.family, pe.redundancy, pe.size_gib, pe.paid_gib, pe.eff_iops, pe.eff_mbps, pe.cap_cost, pe.perf_cost,
       pe.snap_cost, pe.total_cost, pe.price_status, pe.reject_reason,
       CASE WHEN e.m_account IS NOT NULL THEN e.m_physical ELSE coalesce(w.m_physical, pe.zone) END AS physical_zone,
       coalesce(CASE WHEN e.m_account IS NOT NULL THEN e.m_alias ELSE w.m_alias END, pe.account) AS account_alias,
       rp.replica_zone, pe.is_os, pe.vm_tier, pe.min_rank, pe.group_id, pe.eligible
FROM parsed_eligible pe
LEFT JOIN zm e ON e.m_account = pe.account AND e.m_zone = pe.zone
LEFT JOIN zm w ON w.m_account = 'all' AND w.m_zone = pe.zone
LEFT JOIN repl rp ON rp.region = pe.region AND rp.zone = pe.zone"""

EXPAND_FLEET_SQL = """
WITH ok AS (
    SELECT * FROM fleet_specs
    WHERE instances >= 1
      AND len(list_filter(drives, lambda d: (d.iops IS NOT NULL OR d.mbps IS NOT NULL)
                                  AND NOT coalesce(lower(trim(d.disk_type)) IN ('premiumv2_lrs', 'ultrassd_lrs'), false))) = 0
)
SELECT s.spec_id, s.accounts[a.i] AS account, s.zones[z.i] AS zone, s.networks[n.i] AS network,
       CAST(k.inst AS INTEGER) AS instance, CAST(d.i AS INTEGER) AS drive_no,
       printf('%s-%d-a%d-z%d-n%d-%04d',
              CASE WHEN trim(s.prefix, e' \\t') <> '' THEN trim(s.prefix, e' \\t') ELSE 'vm' END,
              s.spec_id, a.i - 1, z.i - 1, n.i - 1, k.inst) AS vm_name,
       s.region, s.drives[d.i].disk_type AS disk_type, s.drives[d.i].root AS root,
       s.drives[d.i].size_gib AS size_gib, s.drives[d.i].iops AS iops, s.drives[d.i].mbps AS mbps,
       CASE WHEN s.drives[d.i].min_sku IS NULL OR lower(trim(s.drives[d.i].min_sku, e' \\t')) = 'none'
            THEN s.min_sku ELSE s.drives[d.i].min_sku END AS min_sku
FROM ok s,
     (SELECT unnest(generate_series(1, len(s.accounts))) AS i) a,
     (SELECT unnest(generate_series(1, len(s.zones))) AS i) z,
     (SELECT unnest(generate_series(1, len(s.networks))) AS i) n,
     (SELECT unnest(generate_series(1, s.instances)) AS inst) k,
     (SELECT unnest(generate_series(1, len(s.drives))) AS i) d"""

LATEST_DISKS_SQL = """
SELECT disk_id, export_file, line_no, captured_at, disk_size, disk_status, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY disk_id) AS copies,
           row_number() OVER (PARTITION BY disk_id
                              ORDER BY captured_at DESC NULLS LAST, export_file DESC, line_no DESC) AS place
    FROM disk_inventory
) WHERE place = 1"""

# Compares every disk with every tier and both metered types.
CHEAPEST_DISK_TYPES_SQL = PARSED_CTE.rstrip() + """,
wanted AS (
    SELECT row_number() OVER () AS id, *, trunc(size_gib) AS s, cap_cost + perf_cost AS current_cost FROM usable
),
offers AS (
    SELECT w.id, t.family, r.price AS cost
    FROM wanted w
    JOIN tiers t ON t.hi_gib >= w.s AND t.tier_iops >= w.eff_iops AND t.tier_mbps >= w.eff_mbps
    JOIN resolved r ON r.region = w.region AND r.kind = 'sku' AND r.name = t.tier || ' ' || w.redundancy AND r.price_status = 'ok'
    UNION ALL
    SELECT w.id, 'premium_v2', 730.0 * w.s * pv2_cap
           + 730.0 * ((greatest(w.eff_iops, 3000) - 3000) * pv2_iops + (greatest(w.eff_mbps, 125) - 125) * pv2_mbps)
    FROM wanted w JOIN metered m USING (region)
    WHERE w.redundancy = 'LRS' AND pv2_cap_s = 'ok' AND pv2_iops_s = 'ok' AND pv2_mbps_s = 'ok'
    UNION ALL
    SELECT w.id, 'ultra', 730.0 * w.s * ul_cap + 730.0 * (w.eff_iops * ul_iops + w.eff_mbps * ul_mbps)
    FROM wanted w JOIN metered m USING (region)
    WHERE w.redundancy = 'LRS' AND ul_cap_s = 'ok' AND ul_iops_s = 'ok' AND ul_mbps_s = 'ok'
),
best AS (
    SELECT w.id, o.family, o.cost,
           row_number() OVER (PARTITION BY w.id ORDER BY o.cost, o.family <> w.family, o.family) AS place
    FROM wanted w JOIN offers o USING (id)
    WHERE w.price_status = 'ok' AND o.cost < w.current_cost - 1e-9
)
SELECT w.export_file, w.line_no, w.family, w.current_cost, coalesce(b.family, w.family) AS best_family,
       coalesce(b.cost, w.current_cost) AS best_cost, w.current_cost - coalesce(b.cost, w.current_cost) AS saving
FROM wanted w LEFT JOIN best b ON b.id = w.id AND b.place = 1"""
