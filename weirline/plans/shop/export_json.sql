SELECT seq,
       '{' || concat_ws(',', '"seq":' || seq, '"user_id":' || user_id, '"item_id":' || item_id,
                        '"category_id":' || category_id, '"behavior":' || to_json(behavior),
                        '"ts":' || ts) || '}' AS document
FROM user_behavior
