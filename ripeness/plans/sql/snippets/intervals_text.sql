string_agg(
    if(lo[4] = 0, '[', '(') || array_to_string(lo[1:3], '.') || ','
    || if(hi[1] > 1e29, 'inf', array_to_string(hi[1:3], '.')) || if(hi[4] = 0, ')', ']'), ' ' ORDER BY lo)
