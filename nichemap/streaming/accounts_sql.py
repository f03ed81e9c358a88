"""DuckDB SQL for the expected output of the `accounts` stream after all weekly posts are processed."""

from nichemap.plans.weekly_sql import categorize_accounts_sql

CURRENT_CATEGORIES = f"""
    WITH main_profiles AS (SELECT * FROM weekly_profiles WHERE feed = 'main'),
    main_posts AS (SELECT * FROM weekly_posts WHERE feed = 'main')
    SELECT * FROM {categorize_accounts_sql("main_profiles", "main_posts", "acnt_id, iso_year, iso_week")}
    QUALIFY row_number() OVER (PARTITION BY acnt_id ORDER BY iso_year DESC, iso_week DESC) = 1
"""
