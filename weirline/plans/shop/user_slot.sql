-- The hash slot of the column user_id.
list_reduce(
    list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
    lambda h, c: (h * 3421 + c) % 536870912
)
