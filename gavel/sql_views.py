"""The marketplace as Spark SQL: views over the derived state, and SQL functions
named after the site's lookups, for users who work in SQL.

``register_sql(spark, root, as_of)`` registers the raw tables, the derived
views (items, available_items, items_count_by_category, bidder_ratings,
seller_ratings, user_wishlist, auction_orders, feedback), and these
temporary functions:

* ``get_user_wishlist(user_id)``: table of the items on a user's wishlist;
* ``check_login_credentials(username, password)``: 1 for correct login data, else 0;
* ``get_items_by_category(category_name)``: available items of a category;
* ``calculate_seller_rating(user_id)`` and ``calculate_bidder_rating(user_id)``:
  the user's average rating in that role, null when unrated;
* ``get_user_orders(user_id)``: the user's orders as buyer.

The functions are SQL bodies over the views, so Catalyst inlines them into
the calling query like any other subquery.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from gavel.operators import catalog, fulfilment, reputation
from gavel.operators.state import MarketState
from gavel.settings import DEFAULT_AS_OF

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION get_user_wishlist(p_user_id BIGINT)
       RETURNS TABLE (user_id BIGINT, item_id BIGINT, title STRING, first_added_at TIMESTAMP,
                      times_added BIGINT, outcome STRING, availability INT)
       RETURN SELECT * FROM user_wishlist WHERE user_id = p_user_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION check_login_credentials(p_username STRING, p_password STRING)
       RETURNS INT
       RETURN SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM users
              WHERE username = p_username AND password_hash = sha2(concat(p_username, ':', p_password), 256)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION get_items_by_category(p_category_name STRING)
       RETURNS TABLE (category_name STRING, item_id BIGINT, title STRING, seller_id BIGINT,
                      starting_price DECIMAL(18,2), buy_now_price DECIMAL(18,2), max_bid DECIMAL(18,2),
                      closed_at TIMESTAMP)
       RETURN SELECT * FROM items_by_category WHERE category_name = p_category_name""",
    """CREATE OR REPLACE TEMPORARY FUNCTION calculate_seller_rating(p_user_id BIGINT)
       RETURNS DOUBLE
       RETURN SELECT max(avg_rating) FROM seller_ratings WHERE user_id = p_user_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION calculate_bidder_rating(p_user_id BIGINT)
       RETURNS DOUBLE
       RETURN SELECT max(avg_rating) FROM bidder_ratings WHERE user_id = p_user_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION get_user_orders(p_user_id BIGINT)
       RETURNS TABLE (user_id BIGINT, role STRING, order_id BIGINT, item_id BIGINT,
                      final_price DECIMAL(18,2), created_at TIMESTAMP, status STRING)
       RETURN SELECT * FROM user_orders WHERE user_id = p_user_id AND role = 'buyer'""",
]


def register_sql(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> MarketState:
    """Register the raw tables, the derived views and the SQL functions."""
    s = MarketState(spark, root, as_of)
    t = s.tables
    t.register_views()
    views = {
        "items": s.items.drop("title"),
        "available_items": catalog.available_items(s.items),
        "items_count_by_category": catalog.items_count_by_category(s.items, t.categories),
        "items_by_category": catalog.items_by_category(s.items, t.categories),
        "user_wishlist": catalog.user_wishlist(t.wishlist, t.users, t.listings, s.items),
        "auction_orders": s.orders,
        "user_orders": fulfilment.user_orders(s.orders, t.users),
        "feedback": s.feedback,
        "bidder_ratings": reputation.ratings_view(s.feedback, t.users, "bidder"),
        "seller_ratings": reputation.ratings_view(s.feedback, t.users, "seller"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
    return s
