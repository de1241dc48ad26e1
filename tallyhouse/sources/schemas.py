"""Declared schemas of the input tables, each stored as `<name>.parquet` in an input directory."""

_TANKS_TYPE = """array<struct<
    fuel_type_name: string, tank_capacity_l: decimal(10,2), stock_l: decimal(10,2)>>"""

# Extracts from the fuel network and the rental chain. The first column is the primary key.
STORED_SCHEMAS = {
    "outlets": f"""
        outlet_id bigint, kind string, station_name string, address string, address2 string,
        city string, region_name string, phone string, station_status string, opened_date date,
        tanks {_TANKS_TYPE}""",
    "staff": """
        staff_id bigint, outlet_id bigint, first_name string, last_name string, role_name string,
        hire_date date, phone string, email string, salary decimal(8,2), is_active boolean,
        username string, password_hash string, last_update timestamp""",
    "patrons": """
        customer_id bigint, first_name string, last_name string, email string, phone string,
        address string, country string, loyalty_card_number string, is_active boolean,
        registered_at timestamp""",
    "fuel_sales": """
        sale_id bigint, station_id bigint, fuel_type_name string, employee_id bigint,
        customer_id bigint, sale_timestamp timestamp, quantity_l decimal(8,3),
        price_per_litre decimal(6,3), payment_method string""",
    "films": """
        film_id bigint, title string, description string, release_year int, language_name string,
        rental_duration int, rental_rate decimal(4,2), length_min int,
        replacement_cost decimal(5,2), rating string, categories array<string>,
        actors array<struct<actor_id: bigint, first_name: string, last_name: string>>""",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp",
    "rentals": """
        rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint,
        return_date timestamp, staff_id bigint, last_update timestamp""",
    "payments": """
        payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint,
        amount decimal(5,2), payment_date timestamp""",
}

# Unvalidated feeds. The first column is an arrival sequence number; rows that share one are
# redelivered duplicates.
FEED_SCHEMAS = {
    "fuel_prices": """
        notice_id bigint, station_name string, fuel_type_name string, regular_price decimal(6,3),
        discounted_price decimal(6,3), effective_from timestamp, received_at timestamp""",
    "deliveries": """
        note_id bigint, reference_no string, station_name string, supplier_name string,
        supplier_phone string, supplier_email string, supplier_country string,
        delivery_date timestamp, received_at timestamp,
        fuel_lines array<struct<
            fuel_type_name: string, quantity_l: decimal(10,2), unit_cost: decimal(6,3)>>""",
    "app_requests": f"""
        request_id bigint, received_at timestamp, kind string, sale_id bigint, rental_id bigint,
        customer_id bigint, store_id bigint, principal_name string,
        sale struct<
            station_name: string, fuel_type_name: string, employee_first: string,
            employee_last: string, loyalty_card_number: string, customer_first: string,
            customer_last: string, sale_timestamp: timestamp, quantity_l: decimal(8,3),
            price_per_litre: decimal(6,3), payment_method: string>,
        fix struct<column_name: string, new_value: string>,
        station struct<
            station_name: string, address: string, city: string, region_name: string,
            phone: string, station_status: string, opened_date: date, tanks: {_TANKS_TYPE}>,
        hire struct<
            first_name: string, last_name: string, role_name: string, station_name: string,
            hire_date: date, phone: string, email: string, salary: decimal(8,2)>,
        person struct<
            first_name: string, last_name: string, email: string, phone: string,
            address: string, loyalty_card_number: string, registered_at: timestamp>,
        film struct<
            title: string, description: string, release_year: int, language_name: string,
            rental_duration: int, rental_rate: decimal(4,2), length_min: int,
            replacement_cost: decimal(5,2), rating: string, categories: array<string>,
            actors: array<struct<first_name: string, last_name: string>>>,
        loan struct<film_title: string, rental_date: timestamp, return_date: timestamp>""",
    "applications": """
        intake_id bigint, applied_at timestamp, email string, first_name string,
        last_name string, phone string, date_of_birth date, summary string,
        preferred_city string, preferred_country string,
        skills array<struct<
            skill_name: string, category: string, proficiency_level: string,
            acquired_date: date>>,
        experience array<struct<
            employer_name: string, job_position: string, start_date: date, end_date: date,
            is_current: boolean>>,
        services array<struct<
            service_name: string, price: decimal(10,2), status: string, active_from: timestamp,
            active_to: timestamp>>,
        company_name string, job_title string,
        job struct<
            city_name: string, country_name: string, salary_min: decimal(12,2),
            salary_max: decimal(12,2), employment_type: string, work_mode: string,
            posted_at: timestamp, closed_at: timestamp>,
        status_history array<struct<status: string, changed_at: timestamp, notes: string>>,
        interviews array<struct<
            rep_email: string, scheduled_at: timestamp, interview_type: string,
            city_name: string, meeting_link: string, outcome: string>>,
        placement struct<
            start_date: date, end_date: date, salary_agreed: decimal(12,2),
            placement_fee: decimal(12,2)>""",
    "film_edits": """
        edit_id bigint, received_at timestamp, film_id bigint, title string, description string""",
}

# The columns of the order star schema that the sales reports use.
SALES_SCHEMAS = {
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_orderpriority string""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "part": "p_partkey bigint, p_name string, p_type string",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

INPUT_SCHEMAS = STORED_SCHEMAS | FEED_SCHEMAS | SALES_SCHEMAS


def id_column(table: str) -> str:
    """Return the name of an input table's record ID column."""
    return INPUT_SCHEMAS[table].split()[0]
