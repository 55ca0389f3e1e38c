"""Column headers of the provider's CSV export and their names in this library."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Export header -> canonical column name, for the enrollment export.
EXPORT_HEADERS = {
    "Case Number": "client_id",
    "Name": "name",
    "Program Name": "program_name",
    "Program Unique Identifier": "program_id",
    "Participant Site Identifier": "site_id",
    "Program Start Date": "start_date",
    "Program End Date": "end_date",
    "Dismissal Reason": "dismissal_reason",
    "Veteran Status (HUD)": "veteran_status",
    "CH": "chronic_code",
    "Age": "age",
    "Relationship": "relationship",
    "Family Name": "family_name",
    "Family Enterprise Identifier": "family_enterprise_id",
    "Gender (HUD)": "gender",
    "Race (HUD)": "race",
    "Ethnicity (HUD)": "ethnicity",
    "Race and Ethnicity (HUD)": "race_ethnicity",
    "DOB": "dob",
    "Family Full SPDAT Total:_2052": "family_score",
    "Total Single SPDAT:_2167": "single_score",
}

# Export header -> canonical column name, for the chronic roster.
ROSTER_HEADERS = {
    "Case Number": "client_id",
    "CH/Not CH": "chronic_code",
}


def conform_columns(df: DataFrame, renames: dict[str, str] = EXPORT_HEADERS) -> DataFrame:
    """Rename export headers to canonical names; columns not listed pass through unchanged."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df
