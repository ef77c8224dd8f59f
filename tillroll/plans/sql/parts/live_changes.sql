-- The lines as the latest change of each leaves them, unless that is a cancel.
SELECT * EXCLUDE (message_id, received_at, changed_at, change_kind)
FROM $usable_changes
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, message_id DESC) = 1
    AND change_kind <> 'cancel'
