-- The members of the five fixed code lists, with their labels.
SELECT * FROM (VALUES
    ('dim_channel', 1, 'ONLINE', 'Tienda online'),
    ('dim_channel', 2, 'OFFLINE', 'Tiendas físicas'),
    ('dim_order_status', 1, 'CREATED', 'Creado, sin pagar'),
    ('dim_order_status', 2, 'PAID', 'Pagado, sin entregar'),
    ('dim_order_status', 3, 'FULFILLED', 'Entregado'),
    ('dim_order_status', 4, 'CANCELLED', 'Cancelado'),
    ('dim_order_status', 5, 'REFUNDED', 'Entregado y reembolsado'),
    ('dim_payment_method', 1, 'CASH', 'Efectivo'),
    ('dim_payment_method', 2, 'CARD', 'Tarjeta'),
    ('dim_payment_method', 3, 'TRANSFER', 'Transferencia'),
    ('dim_payment_method', 4, 'GATEWAY', 'Pasarela de pago (Mercado Pago)'),
    ('dim_traffic_source', 1, 'ads', 'Publicidad en redes'),
    ('dim_traffic_source', 2, 'direct', 'Directo (incl. newsletter)'),
    ('dim_traffic_source', 3, 'referral', 'Referidos (incl. newsletter)'),
    ('dim_traffic_source', 4, 'organic', 'Buscadores'),
    ('dim_traffic_source', -1, 'unknown', 'Desconocido'),
    ('dim_device', 1, 'desktop', 'Computadora'),
    ('dim_device', 2, 'mobile', 'Celular'),
    ('dim_device', 3, 'tablet', 'Tablet'),
    ('dim_device', -1, 'unknown', 'Desconocido')
) members (list_name, member_key, code, description)
