"""Style-master jobs: the assembled client master, its parts, and checks of both masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from karatflow.operators import masters
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import store, tables

CORE_SQL = """
core AS (
  SELECT ps.style_id, ps.style_code AS sku_no, b.style_code AS style_code, g.grp_group_name AS main_group,
    g.grp_name AS sub_group, ps.customer_id,
    CASE WHEN p.legal_name IS NULL OR p.legal_name = '' THEN p.firm_name ELSE p.legal_name END AS legal_name,
    p.firm_name AS party_name, p.party_code
  FROM party_styles ps JOIN style_summaries s ON ps.style_id = s.style_id
  JOIN base_styles b ON ps.reference_id = b.style_id JOIN product_groups g ON ps.grp_no = g.grp_no
  JOIN parties p ON ps.customer_id = p.party_no),
attrs AS (
  SELECT ps.style_id, dc.desg_name AS collection_name, dc.desg_code AS collection_code,
    sm.item_code AS base_metal, ss.item_code AS base_stone, sz.code AS item_size, mk.name AS make_type,
    mf.firm_name AS manufacturer
  FROM party_styles ps JOIN style_summaries s ON ps.style_id = s.style_id
  LEFT JOIN design_collections dc ON s.base_desg_no = dc.desg_no
  LEFT JOIN stock_items sm ON s.base_metal_id = sm.item_id
  LEFT JOIN stock_items ss ON s.base_stone_id = ss.item_id
  LEFT JOIN common_masters sz ON ps.item_size_id = sz.common_master_id
  LEFT JOIN common_masters mk ON ps.make_type_no = mk.common_master_id
  LEFT JOIN parties mf ON ps.company_id = mf.party_no)"""

JOIN_STYLE_MASTER_SQL = "WITH " + CORE_SQL + "\nSELECT * FROM core"

LOOKUP_STYLE_ATTRIBUTES_SQL = "WITH " + CORE_SQL + "\nSELECT * FROM attrs"

CLIENT_MASTER_SQL = CORE_SQL + """,
assembled AS (
  SELECT c.style_id, coalesce(c.sku_no, '') AS sku_no, coalesce(c.style_code, '') AS style_code,
    coalesce(c.main_group, '') AS main_group_prdct_ctg, coalesce(c.sub_group, '') AS sub_group_prdct_ctg,
    coalesce(c.legal_name, '') AS legal_name, coalesce(c.party_name, '') AS party_name,
    coalesce(c.party_code, '') AS party_code, coalesce(a.collection_name, '') AS base_collection_name,
    coalesce(a.collection_code, '') AS base_collection_code, coalesce(a.base_metal, '') AS base_metal,
    coalesce(a.base_stone, '') AS base_stone, coalesce(a.item_size, '') AS item_size,
    coalesce(a.make_type, '') AS make_type, coalesce(a.manufacturer, '') AS manufacturer,
    CAST(coalesce(s.tot_dia_pc, 0) AS BIGINT) AS diamond_pcs,
    CAST(coalesce(s.tot_dia_wt, 0) AS DECIMAL(18,4)) AS diamond_wt,
    CAST(coalesce(s.net_wt + s.net_wt_not_base, 0) AS DECIMAL(18,3)) AS net_wt,
    CAST(coalesce(s.gross_wt, 0) AS DECIMAL(18,3)) AS gross_wt
  FROM core c LEFT JOIN attrs a ON c.style_id = a.style_id LEFT JOIN style_summaries s ON c.style_id = s.style_id
  WHERE contains(lower(c.legal_name), 'meridian')),
client_master AS (
  SELECT row_number() OVER (ORDER BY legal_name, sub_group_prdct_ctg, sku_no, style_id) AS ord, *
  FROM assembled)"""

CLIENT_STYLE_MASTER_SQL = "WITH " + CLIENT_MASTER_SQL + "\nSELECT * FROM client_master"

LOAD_STYLE_MASTER_FILE_SQL = """
SELECT ord, style_code, sku_no AS client_style_no, party_name, main_group_prdct_ctg, sub_group_prdct_ctg,
  diamond_wt, diamond_pcs, gross_wt FROM style_master"""

MASTER_DUPLICATE_KEYS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY style_code ORDER BY ord) AS f_,
             row_number() OVER (PARTITION BY style_code ORDER BY ord DESC) AS l_
           FROM style_master WHERE style_code IS NOT NULL)
SELECT style_code, count(*) AS row_count, min(ord) AS first_ord, max(ord) AS last_ord,
  max(CASE WHEN f_ = 1 THEN main_group_prdct_ctg END) AS first_category,
  max(CASE WHEN l_ = 1 THEN main_group_prdct_ctg END) AS last_category,
  max(CASE WHEN f_ = 1 THEN diamond_wt END) AS first_diamond_wt, count(DISTINCT diamond_wt) AS weights
FROM r GROUP BY style_code HAVING count(*) > 1"""

ORDER_MASTER_ROWS_SQL = """
WITH r AS (SELECT ord, retail_design_code,
  row_number() OVER (ORDER BY retail_design_code ASC NULLS FIRST, maker_design_code ASC NULLS FIRST,
                     ord ASC NULLS FIRST) AS rank FROM design_xref)
SELECT ord, rank, rank = min(rank) OVER (PARTITION BY retail_design_code) AS is_first FROM r"""

STYLE_MASTER_CONFLICTS_SQL = "WITH " + CLIENT_MASTER_SQL + """,
a AS (SELECT sku_no, style_code, diamond_wt AS wt, diamond_pcs AS pcs FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_no, style_code ORDER BY ord) AS k_ FROM style_master) WHERE k_ = 1),
b AS (SELECT sku_no, style_code, diamond_wt AS wt, diamond_pcs AS pcs FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_no, style_code ORDER BY ord) AS k_ FROM client_master) WHERE k_ = 1)
SELECT CASE WHEN a_in THEN a.sku_no ELSE b.sku_no END AS sku_no,
  CASE WHEN a_in THEN a.style_code ELSE b.style_code END AS style_code,
  a_in IS NOT NULL AS in_file, b_in IS NOT NULL AS in_database,
  a.wt AS file_wt, b.wt AS db_wt, a.pcs AS file_pcs, b.pcs AS db_pcs
FROM (SELECT *, true AS a_in FROM a) a FULL JOIN (SELECT *, true AS b_in FROM b) b
  ON a.sku_no IS NOT DISTINCT FROM b.sku_no AND a.style_code IS NOT DISTINCT FROM b.style_code
WHERE a_in IS NULL OR b_in IS NULL OR a.wt IS DISTINCT FROM b.wt OR a.pcs IS DISTINCT FROM b.pcs"""


def client_style_master(spark: SparkSession, folder: str, profile: Profile = DEFAULT, out: str | None = None) -> DataFrame:
    """One client's style master assembled from the database tables, in master order.

    It is written for the order jobs, to ``out`` or a new shared folder, and read back.
    """
    return store.save_table(masters.client_style_master(tables.master_tables(spark, folder), profile), out, "client_master")


def join_style_master(spark: SparkSession, folder: str) -> DataFrame:
    """Customer styles joined to summary, base style, product group and party."""
    return masters.join_style_master(tables.master_tables(spark, folder))


def lookup_style_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Collection, base metal and stone, size, make type and manufacturer of each style."""
    return masters.lookup_style_attributes(tables.master_tables(spark, folder))


def load_style_master_file(spark: SparkSession, folder: str) -> DataFrame:
    """The flat style master file as the order jobs use it."""
    return masters.load_style_master_file(tables.style_master(spark, folder))


def master_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Style codes on several master rows, with the rows each lookup rule picks."""
    return masters.master_duplicate_keys(tables.style_master(spark, folder))


def order_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The database read order of the design cross-reference and each code's first row."""
    return masters.order_master_rows(tables.design_xref(spark, folder))


def style_master_conflicts(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Differences between the flat style master file and the master assembled from the database."""
    db = masters.client_style_master(tables.master_tables(spark, folder), profile)
    return masters.style_master_conflicts(tables.style_master(spark, folder), db)
