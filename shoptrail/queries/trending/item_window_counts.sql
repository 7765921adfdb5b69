WITH source AS ${behaviors}
SELECT window_end, item_id, views, purchases FROM ${item_standings}
