SELECT address_seq_no, territory || ', ' || street || ', ' || building AS address FROM cyprus_addresses
