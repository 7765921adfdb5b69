-- The views in "source" with the end of their hour and their visitor's 29-bit position.
SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                   lambda h, c: (h * 61 + c) % 536870912) AS bit_position
FROM source WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
