"""Report schemas are fixed, whatever the data (empty input and null parents included)."""

import pytest

from crmlens.plans import attribution, extracts, ownership

REPORT = (
    "Oppo_Id string, AccountId string, Account_Name string, Oppo_Name string, StageName string, "
    "Oppo_Created_Date timestamp_ntz, Oppo_Close_Date date, Oppo_Revenue decimal(18,2), Oppo_Owner_Id string, "
    "Oppo_Owner string, CurrencyIsoCode string, Oppo_Type string, Ramp_up_time_years__c double, "
    "Forecast_Type string, Attributable_Forecasts decimal(28,2), Not_Attributable_Forecasts decimal(28,2)"
)
OWNERS = (
    "LeadId string, SDROwner__c string, SalesOwner__c string, Admin string, SDR_Owner_Name string, "
    "Sales_Owner_Name string, Admin_Name string"
)
WON = (
    "Id string, AccountId string, Account_Name string, Name string, StageName string, CreatedDate timestamp_ntz, "
    "CloseDate date, Amount decimal(18,2), OwnerId string, Owner_Name string, Owner_UserRegion__c string, "
    "CurrencyIsoCode string, Type string, Ramp_up_time_years__c double"
)
FORECASTS = (
    "Id string, Account__c string, Account__r_Name string, CreatedDate timestamp_ntz, Date__c date, "
    "Amount__c decimal(18,2), CreatedById string, CreatedBy_Name string, Account__r_Region__c string, "
    "CurrencyIsoCode string, Business_line__c string, Product_Family__c string"
)


def _ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize(
    "job,ddl",
    [
        (attribution.report_forecast_attribution, REPORT),
        (ownership.report_lead_owners, OWNERS),
        (ownership.report_lead_owners_latest, OWNERS),
        (extracts.extract_won_opportunities, WON),
        (extracts.extract_forecasts, FORECASTS),
    ],
    ids=["attribution", "owners", "owners_latest", "won", "forecasts"],
)
def test_report_schema(spark, sf0001, job, ddl):
    assert _ddl(job(spark, sf0001)) == ddl


def test_schema_holds_for_a_year_without_deals(spark, sf0001):
    empty = attribution.report_forecast_attribution(spark, sf0001, as_of="1990-06-30")
    assert _ddl(empty) == REPORT and empty.count() == 0
