"""Legal-entity records from registry search rows and detail documents.

A finalist's entity comes whole from one source: its detail document when
the registry row points at one (non-zero entity id and an index) and the
document is found, otherwise the search row itself. A document that is
found but lacks a name, index or status drops the finalist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions import text

ENTITY_FIELDS = [
    "legal_name", "registration_number", "registration_index", "status",
    "business_address", "resident_agent_name", "resident_agent_address",
]


def detail_documents(details: DataFrame) -> DataFrame:
    """One document per registrationIndex that carries a corporation.

    Repeated documents are identical copies, so any one of them stands for
    the index.
    """
    return details.where(F.col("corporation").isNotNull()).dropDuplicates(["registrationIndex"])


def address_assemble(docs: DataFrame) -> DataFrame:
    return docs.select("registrationIndex", _business_address().alias("business_address"))


def _business_address() -> Column:
    loc = F.col("mainLocation")
    street = loc.getField("streetAddress")
    return F.when(loc.isNull(), F.lit("")).otherwise(text.assemble_address(street))


def entity_from_detail(details: DataFrame) -> DataFrame:
    """Flatten detail documents into entity records with an ``is_valid`` flag."""
    docs = detail_documents(details)
    corp = F.col("corporation")
    agent = F.col("residentAgent")
    out = docs.select(
        "registrationIndex",
        corp.getField("corpName").alias("legal_name"),
        text.number_text(corp.getField("corpRegisterNumber")).alias("registration_number"),
        corp.getField("corpRegisterIndex").alias("registration_index"),
        corp.getField("statusEn").alias("status"),
        _business_address().alias("business_address"),
        text.agent_name(agent).alias("resident_agent_name"),
        text.agent_address(agent).alias("resident_agent_address"),
    )
    valid = (F.col("legal_name").isNotNull() & F.col("registration_index").isNotNull()
             & F.col("status").isNotNull())
    return out.withColumn("is_valid", valid)


def agent_fields(details: DataFrame) -> DataFrame:
    docs = detail_documents(details)
    agent = F.col("residentAgent")
    return docs.select("registrationIndex",
                       text.agent_name(agent).alias("resident_agent_name"),
                       text.agent_address(agent).alias("resident_agent_address"))


def search_entity_columns() -> list[Column]:
    """Entity fields of a search record (registry row or captured hit)."""
    return [_search_field(name).alias(name) for name in ENTITY_FIELDS]


def entity_from_search(registry: DataFrame) -> DataFrame:
    return registry.select("entity_key", *search_entity_columns())


def detail_lookup_key() -> Column:
    """registrationIndex when a search record may have a detail document."""
    eid = F.col("businessEntityId")
    return F.when(eid.isNotNull() & (eid != 0) & F.col("registrationIndex").isNotNull(),
                  F.col("registrationIndex"))


def enrich(candidates: DataFrame, detail_entities: DataFrame, keep_dropped: bool = False) -> DataFrame:
    """Replace each search record by its detail entity when available.

    ``candidates`` carries the search-record columns (businessEntityId,
    registrationNumber, registrationIndex, corpName, statusEn). Adds
    ``source`` ('detail', 'search' or 'dropped') and the entity fields, all
    from one source; dropped rows are removed unless ``keep_dropped``.
    """
    d = detail_entities.select(
        F.col("registrationIndex").alias("_doc_index"), F.col("is_valid").alias("_doc_valid"),
        *[F.col(c).alias("_doc_" + c) for c in ENTITY_FIELDS])
    joined = candidates.select("*", detail_lookup_key().alias("_lookup")).join(
        d, F.col("_lookup") == F.col("_doc_index"), "left")
    found = F.col("_doc_index").isNotNull()
    source = (F.when(found & F.col("_doc_valid"), F.lit("detail"))
              .when(found, F.lit("dropped")).otherwise(F.lit("search")))
    fields = [F.when(source == "detail", F.col("_doc_" + name))
              .when(source == "search", _search_field(name)).alias(name)
              for name in ENTITY_FIELDS]
    if not keep_dropped:
        joined = joined.where(~(found & ~F.col("_doc_valid")))
    return joined.select(*[F.col(c) for c in candidates.columns], source.alias("source"), *fields)


def _search_field(name: str) -> Column:
    """The search-record expression of one entity field."""
    exprs = {
        "legal_name": F.coalesce(F.col("corpName"), F.lit("")),
        "registration_number": text.number_text(F.col("registrationNumber")),
        "registration_index": F.coalesce(F.col("registrationIndex"), F.lit("")),
        "status": F.coalesce(F.col("statusEn"), F.lit("")),
    }
    return exprs.get(name, F.lit(None).cast("string"))


# Equivalent SQL (DuckDB dialect) for entity records from search rows, document
# links, and the flattening of detail documents over ``registry`` and
# ``registry_details``; the tests compare the jobs above with it.
ENTITY_FROM_SEARCH_SQL = """
SELECT entity_key, coalesce(corpName, '') AS legal_name,
  CASE WHEN registrationNumber IS NULL OR registrationNumber = 0 THEN ''
       ELSE CAST(registrationNumber AS VARCHAR) END AS registration_number,
  coalesce(registrationIndex, '') AS registration_index, coalesce(statusEn, '') AS status,
  CAST(NULL AS VARCHAR) AS business_address, CAST(NULL AS VARCHAR) AS resident_agent_name,
  CAST(NULL AS VARCHAR) AS resident_agent_address
FROM registry
"""

DOCUMENT_LINK_SQL = """
SELECT entity_key,
  CASE WHEN registrationIndex IS NULL OR registrationIndex = '' THEN ''
       ELSE 'https://rcp.estado.pr.gov/en/entity-information?c=' || registrationIndex END AS link
FROM registry
"""

_DOC_COLUMNS_SQL = r"""
  CASE WHEN mainLocation IS NULL OR mainLocation.streetAddress IS NULL THEN ''
       ELSE concat_ws(', ', nullif(mainLocation.streetAddress.address1, ''),
                      nullif(mainLocation.streetAddress.address2, ''),
                      nullif(mainLocation.streetAddress.city, ''),
                      nullif(mainLocation.streetAddress.zip, '')) END AS business_address,
  CASE WHEN residentAgent IS NULL THEN ''
       WHEN coalesce(residentAgent.isIndividual, false) AND residentAgent.individualName IS NOT NULL
         THEN concat_ws(' ', nullif(residentAgent.individualName.firstName, ''),
                        nullif(residentAgent.individualName.middleName, ''),
                        nullif(residentAgent.individualName.lastName, ''),
                        nullif(residentAgent.individualName.surName, ''))
       WHEN residentAgent.organizationName IS NOT NULL
         THEN coalesce(residentAgent.organizationName.name, '')
       ELSE '' END AS resident_agent_name,
  CASE WHEN residentAgent IS NULL OR residentAgent.streetAddress IS NULL THEN ''
       ELSE regexp_replace(concat_ws(' ', nullif(residentAgent.streetAddress.address1, ''),
                                     nullif(residentAgent.streetAddress.address2, '')),
                           '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')
       END AS resident_agent_address
"""

ENTITY_FROM_DETAIL_SQL = f"""
SELECT DISTINCT registrationIndex, corporation.corpName AS legal_name,
  CASE WHEN corporation.corpRegisterNumber IS NULL OR corporation.corpRegisterNumber = 0 THEN ''
       ELSE CAST(corporation.corpRegisterNumber AS VARCHAR) END AS registration_number,
  corporation.corpRegisterIndex AS registration_index, corporation.statusEn AS status,
  {_DOC_COLUMNS_SQL},
  corporation.corpName IS NOT NULL AND corporation.corpRegisterIndex IS NOT NULL
    AND corporation.statusEn IS NOT NULL AS is_valid
FROM registry_details WHERE corporation IS NOT NULL
"""

AGENT_FIELDS_SQL = f"""
SELECT DISTINCT registrationIndex, resident_agent_name, resident_agent_address
FROM (SELECT registrationIndex, {_DOC_COLUMNS_SQL} FROM registry_details WHERE corporation IS NOT NULL)
"""

ADDRESS_ASSEMBLE_SQL = f"""
SELECT DISTINCT registrationIndex, business_address
FROM (SELECT registrationIndex, {_DOC_COLUMNS_SQL} FROM registry_details WHERE corporation IS NOT NULL)
"""
