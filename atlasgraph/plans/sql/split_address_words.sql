SELECT address_id, statementid, trim(part, ' ') AS part FROM (
  SELECT address_id, statementid, unnest(CASE WHEN replace(address, ' ', ',') IS NULL THEN [NULL::VARCHAR]
           WHEN strpos(replace(address, ' ', ','), ',') = 0 THEN
             CASE WHEN length(replace(address, ' ', ',')) >= 2 THEN [replace(address, ' ', ','), substr(replace(address, ' ', ','), 2)] ELSE [replace(address, ' ', ',')] END
           WHEN suffix(replace(address, ' ', ','), ',') THEN
             list_slice(string_split(replace(address, ' ', ','), ','), 1, len(string_split(replace(address, ' ', ','), ',')) - 1)
           ELSE string_split(replace(address, ' ', ','), ',') END) AS part
  FROM openownership_addresses
)
