"""Explicit schemas for the legacy source data and the target tables. Types are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(8, 2)
MONEY_TOTAL = DecimalType(18, 2)
TEXT = StringType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CONTROL_FIELDS = ArrayType(columns(tag=TEXT, value=TEXT))
DATA_FIELDS = ArrayType(
    columns(
        tag=TEXT,
        ind1=TEXT,
        ind2=TEXT,
        subfields=ArrayType(columns(code=TEXT, value=TEXT)),
    )
)
RECORD_COLUMNS = ("leader", "controlfields", "datafields")

# Legacy source schemas.

HOLDINGS = columns(
    egid=LONG,
    hseq=LONG,
    l_price=TEXT,
    l_call_num=TEXT,
    l_barcode=TEXT,
    l_location=TEXT,
    l_create_date=TEXT,
)
INCOMING_RECORDS = columns(
    rec_no=LONG, leader=TEXT, controlfields=CONTROL_FIELDS, datafields=DATA_FIELDS
)
PATRON_FILE = columns(
    patron_id=LONG,
    l_profile=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    email=TEXT,
    address_type=TEXT,
    street1=TEXT,
    street2=TEXT,
    city=TEXT,
    province=TEXT,
    country=TEXT,
    postal_code=TEXT,
    phone=TEXT,
    password=TEXT,
)
PATRONS = StructType([StructField("row_no", LONG), *PATRON_FILE])
RECORD_MERGES = columns(lead_id=LONG, sub_id=LONG)
EXPORT_RECORDS = columns(
    file_name=TEXT, rec_no=LONG, kind=TEXT, line=TEXT, payload=BINARY
)
LOOKUPS = columns(
    entry_no=LONG,
    kind=TEXT,
    name=TEXT,
    mapped_to=TEXT,
    shelf=TEXT,
    profile_id=LONG,
    location_id=LONG,
    owning_lib=INT,
)

# Target schemas.

RECORD_ENTRIES = columns(
    id=LONG,
    deleted=BOOLEAN,
    tcn_source=TEXT,
    tcn_value=TEXT,
    marc=TEXT,
    fingerprint=TEXT,
    quality=INT,
)
METARECORDS = columns(
    id=LONG, fingerprint=TEXT, master_record=LONG, sources=ArrayType(LONG)
)
METARECORD_MEMBERS = columns(metarecord=LONG, source=LONG)
CALL_NUMBERS = columns(
    id=LONG, label=TEXT, record=LONG, owning_lib=INT, creator=LONG, editor=LONG
)
COPY_LOCATIONS = columns(entry_no=LONG, location_id=LONG, name=TEXT, owning_lib=INT)
COPIES = columns(
    id=LONG,
    circ_lib=INT,
    creator=LONG,
    call_number=LONG,
    editor=LONG,
    create_date=TIMESTAMP,
    edit_date=TIMESTAMP,
    copy_number=INT,
    status=INT,
    location=LONG,
    loan_duration=INT,
    fine_level=INT,
    age_protect=INT,
    circulate=BOOLEAN,
    deposit=BOOLEAN,
    ref=BOOLEAN,
    holdable=BOOLEAN,
    deposit_amount=MONEY,
    price=MONEY,
    barcode=TEXT,
    circ_modifier=TEXT,
    circ_as_type=TEXT,
    dummy_title=TEXT,
    dummy_author=TEXT,
    alert_message=TEXT,
    opac_visible=BOOLEAN,
    deleted=BOOLEAN,
    floating=BOOLEAN,
    dummy_isbn=TEXT,
    status_changed_time=TIMESTAMP,
    mint_condition=BOOLEAN,
    cost=MONEY,
    active_date=TIMESTAMP,
)
CIRCULATIONS = columns(
    id=LONG,
    target_copy=LONG,
    usr=LONG,
    xact_start=TIMESTAMP,
    due_date=TIMESTAMP,
    checkin_time=TIMESTAMP,
)
ACCOUNTS = columns(
    id=LONG,
    profile=LONG,
    usrname=TEXT,
    email=TEXT,
    passwd=TEXT,
    ident_type=INT,
    ident_value=TEXT,
    first_given_name=TEXT,
    family_name=TEXT,
    day_phone=TEXT,
    home_ou=INT,
    claims_returned_count=INT,
    net_access_level=INT,
    card=LONG,
    mailing_address=LONG,
    billing_address=LONG,
    cards=ArrayType(columns(id=LONG, barcode=TEXT)),
    addresses=ArrayType(
        columns(
            id=LONG,
            street1=TEXT,
            street2=TEXT,
            city=TEXT,
            state=TEXT,
            country=TEXT,
            post_code=TEXT,
        )
    ),
)

# Schemas of all tables that a job can read, from the input data or an upstream stage.
TABLES = {
    "accounts": ACCOUNTS,
    "call_numbers": CALL_NUMBERS,
    "circulations": CIRCULATIONS,
    "copies": COPIES,
    "copy_locations": COPY_LOCATIONS,
    "export_records": EXPORT_RECORDS,
    "holdings": HOLDINGS,
    "incoming_records": INCOMING_RECORDS,
    "lookups": LOOKUPS,
    "metarecord_members": METARECORD_MEMBERS,
    "metarecords": METARECORDS,
    "new_entries": RECORD_ENTRIES,
    "patrons": PATRONS,
    "record_entries": RECORD_ENTRIES,
    "record_merges": RECORD_MERGES,
    "staged_call_numbers": CALL_NUMBERS,
    "staged_copies": COPIES,
    "staged_shelves": COPY_LOCATIONS,
}
