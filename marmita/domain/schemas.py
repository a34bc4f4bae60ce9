"""Schemas of the raw tables and field types of the JSON records they contain."""

# Column holding the timestamp of each row's ingestion batch.
BATCH_TIMESTAMP_COLUMN = "dt_current_timestamp"

RAW_TABLES = {
    "app_users": """
        seq BIGINT, user_id ARRAY<BIGINT>, uuid STRING, first_name STRING, last_name STRING,
        date_birth STRING, city STRING, country STRING, company_name STRING, job STRING,
        phone_number STRING, last_access_time STRING, time_zone STRING, dt_current_timestamp STRING,
        cpf STRING""",
    "customer_profiles": """
        seq BIGINT, id BIGINT, uid STRING, password STRING, first_name STRING, last_name STRING,
        username STRING, email STRING, avatar STRING, gender STRING, phone_number STRING,
        social_insurance_number STRING, date_of_birth STRING,
        employment STRUCT<title: STRING, key_skill: STRING>,
        address STRUCT<city: STRING, street_name: STRING, street_address: STRING, zip_code: STRING,
            state: STRING, country: STRING, coordinates: STRUCT<lat: DOUBLE, lng: DOUBLE>>,
        credit_card STRUCT<cc_number: STRING>,
        subscription STRUCT<plan: STRING, status: STRING, payment_method: STRING, term: STRING>,
        user_id ARRAY<BIGINT>, dt_current_timestamp STRING, cpf STRING""",
    "drivers": """
        seq BIGINT, driver_id BIGINT, uuid STRING, first_name STRING, last_name STRING, date_birth STRING,
        city STRING, country STRING, phone_number STRING, license_number STRING, vehicle_type STRING,
        vehicle_make STRING, vehicle_model STRING, vehicle_year STRING, vehicle_license_plate STRING,
        dt_current_timestamp STRING, cpf STRING""",
    "restaurants": """
        seq BIGINT, restaurant_id BIGINT, uuid STRING, name STRING, address STRING, city STRING,
        country STRING, phone_number STRING, cuisine_type STRING, opening_time STRING, closing_time STRING,
        average_rating DOUBLE, num_reviews BIGINT, dt_current_timestamp STRING, cnpj STRING""",
    "menu_items": """
        seq BIGINT, menu_id BIGINT, restaurant_id BIGINT, uuid STRING, item_name STRING,
        item_description STRING, price DOUBLE, category STRING, availability BOOLEAN,
        dt_current_timestamp STRING, cnpj STRING""",
    "food_orders": """
        order_id STRING, user_id STRING, restaurant_cnpj STRING, menu_id BIGINT,
        driver_license_number STRING, order_date STRING, total_amount DOUBLE, payment_id STRING,
        dt_current_timestamp STRING""",
    "order_status": "order_id STRING, status STRING, status_time STRING, dt_current_timestamp STRING",
    "payments": """
        payment_id BIGINT, uuid STRING, order_id BIGINT, amount DOUBLE, currency STRING,
        payment_method STRING, payment_date STRING, status STRING, dt_current_timestamp STRING""",
    "collection_docs": "seq BIGINT, collection_name STRING, doc STRING",
    "landing_files": "file_path STRING, file_text STRING",
    "feed_responses": """
        response_id BIGINT, request_id BIGINT, feed STRING, asset STRING, url STRING,
        fetched_at TIMESTAMP_NTZ, http_status INT, error_text STRING, body STRING""",
    "asset_watchlist": "watch_id BIGINT, asset STRING",
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING""",
}

USER_DOCUMENT = {
    "user_id": "array<bigint>",
    "uuid": "string",
    "first_name": "string",
    "last_name": "string",
    "date_birth": "string",
    "city": "string",
    "country": "string",
    "company_name": "string",
    "job": "string",
    "phone_number": "string",
    "time_zone": "string",
    "dt_current_timestamp": "string",
    "cpf": "string",
}

PAYMENT_DOCUMENT = {
    "payment_id": "bigint",
    "uuid": "string",
    "order_id": "bigint",
    "amount": "double",
    "currency": "string",
    "payment_method": "string",
    "payment_date": "string",
    "status": "string",
    "dt_current_timestamp": "string",
    "user_id": "array<bigint>",
    "cpf": "string",
}

CREDIT_CARD_RECORD = {
    "id": "bigint",
    "uid": "string",
    "credit_card_number": "string",
    "credit_card_expiry_date": "string",
    "credit_card_type": "string",
    "user_id": "array<bigint>",
    "dt_current_timestamp": "string",
}

MERCHANT_PROFILE_RECORD = {
    "merchant_id": "bigint",
    "city": "string",
    "address": "string",
    "min_order": "double",
    "group_id": "string",
    "price_range": "bigint",
    "shift_opening": "bigint",
    "shift_closing": "bigint",
    "week_availability": "string",
    "pickup_only": "boolean",
    "dt_current_timestamp": "string",
    "cnpj": "string",
}

MERCHANT_CONTRACT_RECORD = {
    "merchant_id": "bigint",
    "name": "string",
    "contract_type": "string",
    "category": "string",
    "sub_category": "string",
    "delivery_time": "bigint",
    "dt_current_timestamp": "string",
    "cnpj": "string",
}

MENU_TABLE = """
    seq BIGINT, menu_id BIGINT, restaurant_id BIGINT, uuid STRING, item_name STRING, item_description STRING,
    price DECIMAL(10,2), category STRING, availability BOOLEAN, cnpj STRING,
    dt_current_timestamp TIMESTAMP_NTZ"""
